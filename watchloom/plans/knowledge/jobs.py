"""Jobs that refresh and search the knowledge base."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.functions.text import ascii_terms
from watchloom.functions.vectors import is_usable
from watchloom.models import encoders, vector_index
from watchloom.models.encoders import TextEncoder
from watchloom.operators import knowledge, search
from watchloom.operators.cleaning import with_catalog
from watchloom.operators.joins import with_key_in
from watchloom.operators.knowledge import current_pages, explode_labels
from watchloom.session import materialize
from watchloom.sources.knowledge_base import SectionStore
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table, read_tables

_RESULT_EXPRS = ("query_id AS incident_id", "rank", "doc_id AS page_id")


def _as_queries(tickets: DataFrame) -> DataFrame:
    return tickets.withColumnsRenamed(
        {"incident_id": "query_id", "embedding": "vector", "service_group": "scope"}
    )


def _as_documents(pages: DataFrame) -> DataFrame:
    return pages.withColumnsRenamed({"page_id": "doc_id", "embedding": "vector"})


def refresh_knowledge_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Apply new wiki crawls to the section embedding store, reprocessing only changed content."""
    store = SectionStore(OutputFolder(spark, out_dir), encoder)
    store.apply_new_crawls(read_table(spark, data_dir, "wiki_pages"))
    return store.sections().drop("labels")


def page_metadata_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each wiki page's metadata, the services it mentions and its links to other pages."""
    return knowledge.build_page_profiles(
        *read_tables(spark, data_dir, "wiki_pages", "service_catalog")
    )


def page_changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that each wiki crawl added, changed or removed."""
    return knowledge.diff_crawls(read_table(spark, data_dir, "wiki_pages"))


def embed_pages_lexical(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sparse term vector per wiki page and return one row per vector entry. Requires no external model."""
    wiki = read_table(spark, data_dir, "wiki_pages")
    body = F.when(
        F.col("markup") == "html", F.regexp_replace("body", "<[^>]*+>", " ")
    ).otherwise(F.col("body"))
    texts = current_pages(wiki, "title", "markup", "body").withColumn(
        "text", F.concat_ws(" ", "title", body)
    )
    vectors = current_pages(wiki, "title", "url", "labels").join(
        encoders.build_lexical_vectors(texts, "page_id"), "page_id"
    )
    stored = (
        OutputFolder(spark, out_dir).table("knowledge/page_vectors").replace(vectors)
    )
    return stored.selectExpr(
        "page_id", "inline(arrays_zip(dimensions, weights)) AS (dimension, weight)"
    )


def embed_sections_semantic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a semantic embedding for each wiki section.

    ``model_dir`` points to an ONNX sentence embedding model. The library does not bundle one; if it is omitted,
    embeddings are learned from the wiki corpus.
    """
    sections = knowledge.sections(
        current_pages(
            read_table(spark, data_dir, "wiki_pages"), "url", "markup", "body"
        )
    )
    if model_dir is None:
        embedded = encoders.with_learned_embedding(
            materialize(sections), ["page_id", "chunk_no"]
        )
    else:
        encoder = encoders.OnnxSentenceEncoder(spark, model_dir)
        embedded = encoders.with_embedding(sections, "text", "embedding", encoder)
    section_vectors = embedded.withColumn(
        "encoder", F.lit("sentence-model" if model_dir else "learned-from-wiki")
    )
    return (
        OutputFolder(spark, out_dir)
        .table("knowledge/section_vectors")
        .replace(section_vectors)
    )


def search_pages_by_vector(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Run an exact nearest-neighbour search for each incident over its service group's wiki pages."""
    tickets, wiki, catalog = read_tables(
        spark, data_dir, "incident_tickets", "wiki_pages", "service_catalog"
    )
    queries = _as_queries(with_catalog(tickets, catalog, "service_group")).select(
        "scope", "query_id", "vector"
    )
    pages = _as_documents(current_pages(wiki, "labels", "embedding"))
    documents = pages.select(explode_labels("scope"), "doc_id", "vector")
    matches = search.find_nearest_neighbours(
        queries.filter(is_usable("vector")),
        documents.filter(is_usable("vector")),
        count,
    )
    return matches.join(_as_documents(current_pages(wiki, "url")), "doc_id").selectExpr(
        *_RESULT_EXPRS, "url", "similarity"
    )


def search_sections_by_summary(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Retrieve the sections most similar to each incident's summary from the pages labelled with its service."""
    tickets, wiki = read_tables(spark, data_dir, "incident_tickets", "wiki_pages")
    sections = knowledge.sections(
        current_pages(wiki, "url", "labels", "markup", "body")
    )
    sections = sections.withColumn(
        "doc_id", F.format_string("%d/%d", "page_id", "chunk_no")
    )
    sections = materialize(encoders.with_embedding(sections, "text", "vector", encoder))
    queries = encoders.with_embedding(
        tickets.filter(F.col("summary").rlike(r"(?U)\S")), "summary", "vector", encoder
    )
    matches = search.find_nearest_neighbours(
        queries.selectExpr("service AS scope", "incident_id AS query_id", "vector"),
        sections.select(explode_labels("scope"), "doc_id", "vector"),
        count,
    )
    output_cols = (
        "rank",
        "page_id",
        "chunk_no",
        "url",
        "section_title",
        "text",
        "similarity",
    )
    return matches.join(sections, "doc_id").selectExpr(
        "query_id AS incident_id", *output_cols
    )


def approx_page_search(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    probes: int | None = None,
    recall: float = 0.97,
) -> DataFrame:
    """Run an approximate nearest-neighbour search for each incident over all wiki pages.

    Trades some recall for scalability by searching only the ``probes`` nearest index cells. By default, enough cells
    are probed to reach the target ``recall``.
    """
    tickets, wiki = read_tables(spark, data_dir, "incident_tickets", "wiki_pages")
    queries = (
        _as_queries(tickets).select("query_id", "vector").filter(is_usable("vector"))
    )
    documents = _as_documents(current_pages(wiki, "embedding")).filter(
        is_usable("vector")
    )
    matches = vector_index.find_approximate_neighbours(
        queries, documents, count, probes, recall
    )
    return matches.selectExpr(*_RESULT_EXPRS, "similarity")


def hybrid_page_search(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Retrieve pages in each incident's service group using reciprocal rank fusion of BM25 and vector rankings."""
    tickets, wiki, catalog = read_tables(
        spark, data_dir, "incident_tickets", "wiki_pages", "service_catalog"
    )
    vector = F.when(is_usable("vector"), F.col("vector")).alias("vector")
    queries = _as_queries(with_catalog(tickets, catalog, "service_group"))
    queries = queries.select(
        "scope",
        "query_id",
        F.array_distinct(ascii_terms("summary")).alias("terms"),
        vector,
    )
    pages = _as_documents(current_pages(wiki, "labels", "embedding", "body"))
    pages = materialize(
        pages.select("doc_id", "labels", vector, ascii_terms("body").alias("terms"))
    )
    weighted_pages = pages.drop("terms").join(
        search.bm25_weights(pages, queries), "doc_id", "left"
    )
    documents = with_key_in(
        weighted_pages.select("*", explode_labels("scope")).drop("labels"),
        queries,
        "scope",
    )
    return search.reciprocal_rank_fusion(queries, documents, count).selectExpr(
        *_RESULT_EXPRS, "keyword_rank", "vector_rank", "score"
    )


def build_knowledge_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the edge and node tables for the graph of services, owners, runbooks, issue types and incidents."""
    out = OutputFolder(spark, out_dir)
    tables = read_tables(
        spark, data_dir, "service_catalog", "wiki_pages", "incident_tickets"
    )
    edges = out.table("knowledge/graph/edges").replace(knowledge.graph_edges(*tables))
    out.table("knowledge/graph/nodes").replace(knowledge.graph_nodes(edges))
    return edges


def service_knowledge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each service's owner, runbooks, experts and recent incident history."""
    return knowledge.build_service_summaries(
        *read_tables(
            spark, data_dir, "service_catalog", "wiki_pages", "incident_tickets"
        )
    )


def learn_from_resolved_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert resolved incidents and their confirmed fixes into the knowledge base, and append new wiki pages."""
    wiki = read_table(spark, data_dir, "wiki_pages")
    history_tables = read_tables(
        spark, data_dir, "incident_tickets", "alert_actions", "operator_feedback"
    )
    page_entries = knowledge.page_entries(wiki)
    incident_entries = knowledge.resolved_incident_entries(*history_tables)
    entry_table = OutputFolder(spark, out_dir).table("knowledge/entries", ["learned"])
    entry_table.upsert(incident_entries.withColumn("learned", F.lit(1)), ["entry_id"])
    entry_table.append_new(page_entries.withColumn("learned", F.lit(0)), ["entry_id"])
    return entry_table.read(page_entries.schema)


def draft_playbooks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Draft a playbook for each incident type from the remediations that operators marked effective."""
    return knowledge.playbook_steps(
        *read_tables(spark, data_dir, "incident_tickets", "operator_feedback"), count
    )
