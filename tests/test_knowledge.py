"""Tests for sectioning, encoders, retrieval and explanations. Inline pages and model responses are synthetic."""

import json
import re
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np
import pytest

from tests.support import (
    as_rows,
    at,
    append_input_rows,
    read_json_rows,
    read_input,
    get_sample_data_dir,
)
from watchloom.models.encoders import with_embedding
from watchloom.operators import knowledge
from watchloom.plans.diagnosis.jobs import language_model_rca
from watchloom.plans.knowledge import jobs
from watchloom.sources.knowledge_base import SectionStore
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table

HTML = """<!DOCTYPE html><html><HEAD><title>Hidden</title></HEAD><body><header>Intro &amp;lt; 1 <2s</header>
<nav><nav>a</nav><h3>Menu</h3><script>"</nav>"</script></nav><!-- <h2>no</h2> <script> -->
<H2 class="x">R&amp;D <em>notes</em></H2><p>one</p><p>two&nbsp;&#233;</p><hr>
<h3>Empty</h3> <h1></h1>&lt;h2&gt;<footer>x</footer>"""

MARKDOWN = """Lead <b>&amp;\r
# One\r
```
# comment
```
#hash
####### seven
## Empty

### Two  words
```
# never closed"""


def page(page_id: int, day: int, body: str | None, **overrides: object) -> dict:
    metadata = {
        "page_id": page_id,
        "crawl_date": at(days=day).date(),
        "title": "T",
        "url": f"wiki/{page_id}",
    }
    return metadata | {"markup": "markdown", "body": body} | overrides


def test_splits_pages_only_at_valid_headings(spark):
    pages_df = spark.createDataFrame(
        [(1, "html", HTML), (2, "markdown", MARKDOWN), (3, "html", None)],
        ["page_id", "markup", "body"],
    )
    assert sorted(knowledge.sections(pages_df).collect()) == [
        (1, 1, None, "Intro &lt; 1 <2s"),
        (1, 2, "R&D notes", "one two é"),
        (1, 3, "", "<h2>"),
        (2, 1, None, "Lead <b>&amp;"),
        (2, 2, "One", "``` # comment ``` #hash ####### seven"),
        (2, 3, "Two words", "``` # never closed"),
    ]


class SectionParser(HTMLParser):
    """Reference HTML parser that collects a ``[title, text]`` pair for each section."""

    def __init__(self) -> None:
        super().__init__()
        self.sections = [[None, ""]]
        self.hidden = 0
        self.in_heading = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._handle_tag(tag, opens=True)

    def handle_endtag(self, tag: str) -> None:
        self._handle_tag(tag, opens=False)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.sections[-1][0 if self.in_heading else 1] += data

    def _handle_tag(self, tag: str, opens: bool) -> None:
        if tag in ("head", "script", "style", "nav", "footer"):
            self.hidden += 1 if opens else -1
        elif re.fullmatch("h[1-6]", tag) and not self.hidden:
            self.in_heading = opens
            self.sections += [["", ""]] if opens else []
        self.handle_data(" ")


def parse_sections(markup: str, body: str) -> list[tuple[str | None, str]]:
    parser, in_code_block = SectionParser(), False
    if markup == "html":
        parser.feed(body)
        parser.close()
    else:
        for line in body.split("\n"):
            in_code_block ^= line.startswith("```")
            if not in_code_block and (heading := re.match("#{1,6} (.*)", line)):
                parser.sections.append([heading[1], ""])
            else:
                parser.handle_data(f" {line}")
    return [
        (title and " ".join(title.split()), " ".join(text.split()))
        for title, text in parser.sections
        if text.strip()
    ]


def test_refresh_stores_sections_from_latest_crawl(spark):
    crawled_pages = read_input(get_sample_data_dir("sf0.1"), "wiki_pages")
    latest_crawl_date = max(row["crawl_date"] for row in crawled_pages)
    expected = {
        (row["page_id"], chunk_no, *section, row["title"], row["url"], row["author"])
        for row in crawled_pages
        if row["crawl_date"] == latest_crawl_date
        for chunk_no, section in enumerate(
            parse_sections(row["markup"], row["body"] or ""), start=1
        )
    }
    stored_rows = jobs.refresh_knowledge_base(
        spark, get_sample_data_dir("sf0.1")
    ).collect()
    assert sorted(row[:-1] for row in stored_rows) == sorted(expected)
    assert len({tuple(row["embedding"]) for row in stored_rows}) > 0.99 * len(
        {row["text"] for row in stored_rows}
    )


def test_removes_deeply_nested_boilerplate(spark):
    body = f"<head><title>t</title><body>{'<nav>menu' * 10}{'</nav>more' * 9}</nav><h1>Title</h1>text</footer> end"
    pages_df = spark.createDataFrame([(1, "html", body)], ["page_id", "markup", "body"])
    assert knowledge.sections(pages_df).collect() == [(1, 1, "Title", "text end")]


def test_long_pages_are_not_truncated(spark):
    lines = "<i>word</i>\n" * 100_000
    pages = [
        (1, "html", f"<nav>{lines}</nav><h1>{lines}</h1>{lines}"),
        (2, "markdown", f"```\n{lines}```\n{lines}"),
    ]
    sections_df = knowledge.sections(
        spark.createDataFrame(pages, ["page_id", "markup", "body"])
    )
    assert [row["text"].count("word") for row in sorted(sections_df.collect())] == [
        100_000,
        200_000,
    ]


def test_incremental_refresh_reprocesses_only_changed_pages(spark, tmp_path):
    def refresh(run_id: float, *pages: dict) -> list[tuple]:
        def encode_as_run_id(texts: Sequence[str]) -> np.ndarray:
            return np.full((len(texts), 1), run_id)

        sections_df = jobs.refresh_knowledge_base(
            spark,
            append_input_rows(tmp_path, wiki_pages=list(pages)),
            str(tmp_path),
            encode_as_run_id,
        )
        return sorted(
            sections_df.selectExpr(
                "page_id", "chunk_no", "text", "embedding[0]"
            ).collect()
        )

    refresh(
        1,
        page(1, 0, "same"),
        page(1, 0, "same"),
        page(2, 0, "a\n# H\nb"),
        page(3, 0, "gone"),
        page(4, 0, "emptied"),
    )
    second_run = refresh(
        2,
        page(1, 1, "same", revision=2),
        page(2, 1, "c"),
        page(4, 1, None),
        page(5, 1, "new"),
    )
    assert (
        second_run
        == refresh(3)
        == [(1, 1, "same", 1), (2, 1, "c", 2), (5, 1, "new", 2)]
    )
    records = read_json_rows(tmp_path / "knowledge/records/crawl_date=2025-01-31")
    assert sorted(record["text"] for record in records) == ["c", "new"]
    assert refresh(4, page(3, 2, "gone")) == [(3, 1, "gone", 4)]


def test_multi_batch_crawl_stays_complete_across_compactions(spark, tmp_path):
    store = SectionStore(OutputFolder(spark, str(tmp_path)), None, compact_every=2)
    batches = [
        [page(1, 0, "a"), page(2, 0, "b")],
        [page(1, 1, "a")],
        [page(3, 1, "c")],
        [page(2, 1, "d")],
    ]
    for pages, expected_texts in zip(batches, ["ab", "a", "ac", "acd"]):
        store.apply_new_crawls(
            read_table(
                spark, append_input_rows(tmp_path, wiki_pages=pages), "wiki_pages"
            )
        )
        assert sorted(row["text"] for row in store.sections().collect()) == list(
            expected_texts
        )


def test_default_encoder_uses_no_python_udfs(spark, capsys):
    embedded_df = with_embedding(
        spark.sql("SELECT 'Disk disk disk full FULL full full' AS text"),
        "text",
        "vector",
    )
    assert sorted(embedded_df.first()["vector"])[-3:] == pytest.approx([0, 0.6, 0.8])
    embedded_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def unit_vectors(rows: list[dict], id_column: str) -> dict[object, np.ndarray]:
    vectors = {row[id_column]: np.array(row["embedding"] or [], float) for row in rows}
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if len(vector) == 32 and vector.any()
    }


def test_approximate_search_recall_exceeds_90_percent(spark):
    data_dir = get_sample_data_dir("sf0.1")
    crawled_pages = read_input(data_dir, "wiki_pages")
    latest_crawl_date = max(row["crawl_date"] for row in crawled_pages)
    pages = unit_vectors(
        [row for row in crawled_pages if row["crawl_date"] == latest_crawl_date],
        "page_id",
    )
    tickets = unit_vectors(read_input(data_dir, "incident_tickets"), "incident_id")
    page_matrix = np.array(list(pages.values()))
    top5_cutoffs = {
        incident_id: np.sort(page_matrix @ vector)[-5]
        for incident_id, vector in tickets.items()
    }
    matches = jobs.approx_page_search(spark, data_dir).collect()
    assert (
        len({(row["incident_id"], row["page_id"]) for row in matches})
        == len(matches)
        == 5 * len(tickets)
    )
    assert all(
        abs(score - tickets[incident_id] @ pages[page_id]) < 1e-9
        for incident_id, _, page_id, score in matches
    )
    assert (
        np.mean(
            [
                score > top5_cutoffs[incident_id] - 1e-9
                for incident_id, _, _, score in matches
            ]
        )
        > 0.9
    )


def test_learned_embeddings_match_related_texts_without_shared_words(spark, tmp_path):
    topics = [
        ["heap", "leak", "speicher", "swap", "dump", "mémoire"],
        ["lock", "query", "abfrage", "pool", "index", "requête"],
    ]
    rng = np.random.default_rng(0)
    bodies = ["heap leak", "speicher mémoire", "abfrage requête", "!!"] + [
        " ".join(rng.choice(topics[n % 2], 4)) for n in range(60)
    ]
    data_dir = append_input_rows(
        tmp_path, wiki_pages=[page(n, 0, body) for n, body in enumerate(bodies)]
    )
    vectors = {
        row["page_id"]: np.array(row["embedding"])
        for row in jobs.embed_sections_semantic(spark, data_dir).collect()
    }
    assert (
        vectors[0] @ vectors[1] > 0.8
        and vectors[0] @ vectors[2] < 0.4
        and not vectors[3].any()
    )


def build_one_hot_model(vocabulary_size: int) -> bytes:
    """Build an ONNX model that one-hot encodes tokens, serialized directly in the protobuf wire format."""

    def varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + varint(value // 128)
        )

    def field(field_number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return varint(8 * field_number) + varint(value)
        return varint(8 * field_number + 2) + varint(len(value)) + value

    def value_info(name: bytes, element_type: int) -> bytes:
        return field(1, name) + field(2, field(1, field(1, element_type)))

    weights = np.eye(vocabulary_size, dtype="<f4").tobytes()
    tensor = (
        2 * field(1, vocabulary_size)
        + field(2, 1)
        + field(8, b"table")
        + field(9, weights)
    )
    node = (
        field(1, b"table")
        + field(1, b"input_ids")
        + field(2, b"states")
        + field(4, b"Gather")
    )
    graph_io = field(11, value_info(b"input_ids", 7)) + field(
        12, value_info(b"states", 1)
    )
    return (
        field(1, 8)
        + field(8, field(2, 13))
        + field(7, field(1, node) + field(2, b"g") + field(5, tensor) + graph_io)
    )


def test_sentence_model_does_not_truncate_long_text(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "start": 1, "end": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    (tmp_path / "model").mkdir()
    tokenizer.save(str(tmp_path / "model/tokenizer.json"))
    (tmp_path / "model/model.onnx").write_bytes(build_one_hot_model(3))
    data_dir = append_input_rows(
        tmp_path, wiki_pages=[page(1, 0, "start " * 400 + "end " * 300)]
    )
    (section,) = jobs.embed_sections_semantic(
        spark, data_dir, model_dir=str(tmp_path / "model")
    ).collect()
    assert (
        section["embedding"] == pytest.approx([0, 0.8, 0.6])
        and section["encoder"] == "sentence-model"
    )


@pytest.fixture
def cpu_incident(spark, tmp_path) -> str:
    page_fields = {"labels": ["api", "core"], "embedding": [1.0] * 32}
    ticket = {
        "service": "api",
        "started_at": at(),
        "summary": "CPU spike troubleshooting",
        "embedding": [1.0] * 32,
    }
    return append_input_rows(
        tmp_path,
        wiki_pages=[
            page(
                1,
                0,
                "# Disks\nFree some space\n# Processor\nAfter a CPU spike, profile the workers",
                **page_fields,
            )
        ],
        incident_tickets=[
            ticket | {"incident_id": "INC-1"},
            {"incident_id": "INC-2", "started_at": at()},
        ],
        service_catalog=[{"service": "api", "service_group": "core"}],
        context_events=[],
        app_logs=[],
    )


def test_summary_search_ranks_matching_section_first(spark, cpu_incident):
    matches_df = jobs.search_sections_by_summary(spark, cpu_incident).orderBy("rank")
    assert matches_df.select("incident_id", "section_title").collect() == [
        ("INC-1", "Processor"),
        ("INC-1", "Disks"),
    ]


def test_llm_rca_uses_retrieved_passages_and_falls_back_to_rules(spark, cpu_incident):
    def fake_llm(prompts: Sequence[str]) -> list[str]:
        answer = json.dumps({"explanation": "busy workers", "remedy": "profile them"})
        return [
            (
                f"Here it is: {answer}"
                if "profile the workers" in prompt
                else "I cannot tell"
            )
            for prompt in prompts
        ]

    llm_row, fallback_row = as_rows(
        language_model_rca(spark, cpu_incident, model=fake_llm).orderBy("incident_id")
    )
    assert (llm_row["answered_by"], llm_row["remedy"], llm_row["sources"]) == (
        "model",
        "profile them",
        ["wiki/1"],
    )
    assert (
        fallback_row["answered_by"] == "rules"
        and "unknown" in fallback_row["explanation"]
    )
