"""Build a knowledge base from the wiki: pages, their sections and links, and a graph relating them to services."""

import html

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchloom.functions import markup
from watchloom.functions.columns import (
    as_sorted_set,
    collect_sorted,
    evaluate_once,
    coalesce_to_empty_array,
    all_not_null,
    union_all,
)
from watchloom.functions.hashing import fingerprint
from watchloom.functions.text import ascii_terms, collapse_spaces, strip
from watchloom.functions.times import DAY, seconds_between, shift_timestamp
from watchloom.operators import topology
from watchloom.operators.feedback import get_latest_reviews
from watchloom.operators.groups import top_n_per_group
from watchloom.operators.joins import join_skewed, with_key_in


def current_pages(wiki_pages: DataFrame, *columns: str) -> DataFrame:
    """Return ``page_id`` and ``columns`` for the pages in the latest crawl, deduplicated."""
    latest_crawl_date = wiki_pages.agg(F.max("crawl_date")).scalar()
    return (
        wiki_pages.filter(F.col("crawl_date") == latest_crawl_date)
        .select("page_id", *columns)
        .distinct()
    )


def explode_labels(output_col: str) -> Column:
    return F.explode(as_sorted_set("labels")).alias(output_col)


def runbooks(wiki_pages: DataFrame) -> DataFrame:
    """Return one row per current runbook and label, with the label as ``service``."""
    pages = current_pages(
        wiki_pages, "space", "url", "author", "updated_at", "labels"
    ).filter("space = 'runbooks'")
    return pages.select(
        "page_id", "url", "author", "updated_at", explode_labels("service")
    )


def runbook_links(wiki_pages: DataFrame) -> DataFrame:
    """Return one ``(service, runbook_url)`` row per service, for use in alerts."""
    return (
        runbooks(wiki_pages).groupBy("service").agg(F.min("url").alias("runbook_url"))
    )


def _decode_entities(texts: pd.Series) -> pd.Series:
    return texts.map(html.unescape, na_action="ignore")


def sections(pages: DataFrame) -> DataFrame:
    """Split pages into non-empty sections with ``chunk_no``, ``section_title``, ``text`` and the page metadata."""
    is_html = F.col("markup") == "html"
    decode_udf = F.pandas_udf(_decode_entities, "string")
    metadata_cols = [name for name in pages.columns if name not in ("markup", "body")]
    raw_sections = F.when(is_html, markup.split_html_sections(F.col("body"))).otherwise(
        markup.split_markdown_sections(F.col("body"))
    )

    def normalize_text(text_col: str) -> Column:
        encoded = F.when(is_html & F.col(text_col).contains("&"), F.col(text_col))
        return collapse_spaces(F.coalesce(decode_udf(encoded), text_col))

    # A page body is a single value in one row, so its window partition always fits in one task.
    chunk_no = F.row_number().over(Window.partitionBy("page_id").orderBy("_place"))
    return (
        pages.select(
            *metadata_cols,
            "markup",
            F.posexplode(raw_sections).alias("_place", "_part"),
        )
        .withColumns(
            {
                "section_title": normalize_text("_part.title"),
                "_text": normalize_text("_part.text"),
            }
        )
        .withColumn("text", evaluate_once(F.col("_text")))
        .filter("text != ''")
        .select(*metadata_cols, chunk_no.alias("chunk_no"), "section_title", "text")
    )


def build_page_profiles(wiki_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each current page's metadata, links to other current pages, inbound link count and mentioned services."""
    bodies = current_pages(wiki_pages, "url", "body")
    pages = current_pages(wiki_pages, "url", "title", "author", "labels")
    # Several pages may share a URL. A page's link to its own URL counts only if another page has that URL too.
    pages_per_url = pages.groupBy(F.col("url").alias("link")).agg(
        F.count("*").alias("owners")
    )
    links = (
        bodies.select(
            "page_id",
            "url",
            F.explode(markup.extract_link_targets(F.col("body"))).alias("link"),
        )
        .transform(join_skewed, pages_per_url, ["link"])
        .filter("link != url OR owners > 1")
        .select("page_id", "link")
    )
    tokens = bodies.select(
        "page_id",
        F.explode(F.array_distinct(ascii_terms("body", also="-"))).alias("service"),
    )
    outgoing = (
        union_all([links, tokens.join(catalog, "service", "left_semi")])
        .groupBy("page_id")
        .agg(
            collect_sorted("link").alias("links"),
            collect_sorted("service").alias("services"),
        )
    )
    incoming = links.groupBy(F.col("link").alias("url")).agg(
        F.count("*").alias("linking")
    )
    return (
        pages.join(outgoing, "page_id", "left")
        .transform(join_skewed, incoming, ["url"], "left")
        .withColumns(
            {
                "labels": as_sorted_set("labels"),
                "links": coalesce_to_empty_array("links"),
                "services": coalesce_to_empty_array("services"),
            }
        )
        .withColumn(
            "inbound_links",
            F.expr("coalesce(linking, 0) - int(array_contains(links, url))"),
        )
        .select(
            "page_id",
            "url",
            "title",
            "author",
            "labels",
            "links",
            "inbound_links",
            "services",
        )
    )


def diff_crawls(wiki_pages: DataFrame) -> DataFrame:
    """Return the pages added, changed or removed in each crawl. Content is hashed to avoid shuffling page bodies."""
    content_hash = fingerprint("title", "body").alias("content")
    versions = wiki_pages.select(
        "crawl_date", "page_id", "revision", content_hash
    ).distinct()
    # One row per crawl date, so the unpartitioned window below stays small.
    crawls = wiki_pages.select("crawl_date").distinct()
    crawl_pairs = crawls.withColumn(
        "previous_date", F.lag("crawl_date").over(Window.orderBy("crawl_date"))
    ).dropna()
    old = versions.toDF("previous_date", "page_id", "old_revision", "old_content").join(
        crawl_pairs, "previous_date"
    )
    new = versions.toDF("crawl_date", "page_id", "new_revision", "new_content").join(
        crawl_pairs, "crawl_date", "left_semi"
    )
    change_type = "CASE WHEN old_content IS NULL THEN 'new' WHEN new_content IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old.join(new, ["crawl_date", "page_id"], "full")
        .filter("old_content IS DISTINCT FROM new_content")
        .selectExpr(
            "crawl_date",
            "page_id",
            f"{change_type} AS change",
            "old_revision",
            "new_revision",
        )
    )


def graph_edges(
    catalog: DataFrame, wiki_pages: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the knowledge graph's ``(src, relation, dst)`` edges, with node IDs formatted as ``kind:name``."""

    def build_edges(
        df: DataFrame, source: tuple[str, str], relation: str, target: tuple[str, str]
    ) -> DataFrame:
        src, dst = (
            f"'{kind}:' || nullif({name_col}, '')"
            for kind, name_col in (source, target)
        )
        return df.selectExpr(
            f"{src} AS src", f"'{relation}' AS relation", f"{dst} AS dst"
        )

    service_node = ("service", "service")
    page_node = ("page", "url")
    applicable_services = F.split(
        F.regexp_extract("body", r"Applicable Services:([^<\r\n]*)", 1), ","
    )
    service_runbooks = (
        current_pages(
            wiki_pages.withColumn("names", applicable_services), "space", "url", "names"
        )
        .filter("space = 'runbooks'")
        .select("url", F.explode("names").alias("name"))
        .withColumn("service", strip("name"))
    )
    incident_type_pages = (
        current_pages(wiki_pages, "space", "url", "labels")
        .filter("space IN ('runbooks', 'postmortems')")
        .select("url", explode_labels("incident_type"))
        .transform(with_key_in, tickets, "incident_type")
    )
    relations = [
        build_edges(
            topology.calls(catalog),
            ("service", "caller"),
            "calls",
            ("service", "callee"),
        ),
        build_edges(catalog, service_node, "owned_by", ("team", "team")),
        build_edges(
            catalog.selectExpr("service", "inline(on_call)"),
            service_node,
            "owned_by",
            ("person", "engineer"),
        ),
        build_edges(
            tickets, service_node, "related_to_incident", ("incident", "incident_id")
        ),
        build_edges(service_runbooks, service_node, "has_runbook", page_node),
        build_edges(
            incident_type_pages, ("issue", "incident_type"), "documented_in", page_node
        ),
    ]
    return union_all(relations).dropna().distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(id, kind, name)`` for each distinct node in ``edges``."""
    node_ids = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    return node_ids.selectExpr(
        "id", "split(id, ':', 2)[0] AS kind", "split(id, ':', 2)[1] AS name"
    )


def build_service_summaries(
    catalog: DataFrame, wiki_pages: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return each service's team, runbooks and their authors, dependency runbooks, and last-day incident count."""
    service_runbooks = runbooks(wiki_pages).select("service", "url", "author")
    callee_runbooks = topology.calls(catalog).join(
        service_runbooks.withColumnRenamed("service", "callee"), "callee"
    )
    recent_tickets = tickets.filter(
        F.col("started_at")
        > shift_timestamp(tickets.agg(F.max("started_at")).scalar(), -DAY)
    )
    sources = [
        service_runbooks,
        callee_runbooks.selectExpr("caller AS service", "url AS callee_url"),
        recent_tickets.select("service", "incident_id"),
    ]
    by_service = union_all(sources).groupBy("service")
    by_service = by_service.agg(
        collect_sorted("url").alias("runbooks"),
        collect_sorted("author").alias("experts"),
        F.array_except(collect_sorted("callee_url"), F.collect_set("url")).alias(
            "dependency_runbooks"
        ),
        F.count("incident_id").alias("recent_incidents"),
    )
    summaries = (
        catalog.select("service", "team").join(by_service, "service", "left").fillna(0)
    )
    return summaries.withColumns(
        {
            name: coalesce_to_empty_array(name)
            for name in ("runbooks", "experts", "dependency_runbooks")
        }
    )


def page_entries(wiki_pages: DataFrame) -> DataFrame:
    """Return a knowledge base entry for each current page."""
    null_cols = (f"string(NULL) AS {name}" for name in ("service", "cause", "fix"))
    return current_pages(wiki_pages, "title").selectExpr(
        "'page:' || page_id AS entry_id", "title", *null_cols
    )


def resolved_incident_entries(
    tickets: DataFrame, actions: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return a knowledge base entry for each confirmed incident that is still resolved and had an effective fix."""
    resolved = (
        actions.filter("action_type IN ('resolved', 'reopened')")
        .groupBy("incident_id")
        .agg(
            F.expr(
                "max_by(action_type = 'resolved', struct(ts, action_id)) AS resolved"
            )
        )
        .filter("resolved")
    )
    effective_fixes = get_latest_reviews(
        feedback, "is_false_positive", "remediation_effective", "reason", "action_taken"
    ).filter(
        "NOT is_false_positive AND remediation_effective AND action_taken IS NOT NULL"
    )
    remediated_tickets = tickets.join(resolved, "incident_id").join(
        effective_fixes, "incident_id"
    )
    return remediated_tickets.selectExpr(
        "'incident:' || incident_id AS entry_id",
        "summary AS title",
        "service",
        "reason AS cause",
        "action_taken AS fix",
    )


def playbook_steps(
    tickets: DataFrame, feedback: DataFrame, max_steps: int
) -> DataFrame:
    """Return each incident type's top cause and remedy pairs, with the mean recovery time of successful attempts."""
    reviews = get_latest_reviews(
        feedback, "is_false_positive", "remediation_effective", "reason", "action_taken"
    )
    confirmed_tickets = tickets.join(reviews, "incident_id").filter(
        "NOT is_false_positive"
    )
    is_recovered = F.expr("remediation_effective AND ended_at >= started_at")
    recovery_seconds = F.when(is_recovered, seconds_between("started_at", "ended_at"))
    remedies = (
        confirmed_tickets.filter(
            all_not_null("incident_type", "action_taken", "remediation_effective")
        )
        .groupBy(
            "incident_type",
            F.col("reason").alias("cause"),
            F.col("action_taken").alias("remedy"),
        )
        .agg(
            F.count("*").alias("tried"),
            F.count_if("remediation_effective").alias("worked"),
            F.avg(recovery_seconds).alias("mean_recovery_seconds"),
        )
        .filter("worked > 0")
    )
    # Apply Laplace smoothing so that a single success does not outrank a high success rate over many attempts.
    success_rate = F.expr("(worked + 1) / (tried + 2)")
    return top_n_per_group(
        remedies,
        ["incident_type"],
        [success_rate.desc(), "remedy", "cause"],
        max_steps,
        "step",
    )
