"""Tests for the jobs and the pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import to_row_counter, make_edge_case_rows, generate_text, table
from tests.llm.test_dedup import apply_random_edits
from tests.llm.test_tokens import RANKS, WORDS, load_reference_encoder
from tests.support import assert_same_rows, read_input, get_sample_data_dir
from watchloom.llm import jobs
from watchloom.llm.corpus import store

ALL_JOBS = [
    jobs.bpe_round_trip,
    jobs.exact_copies,
    jobs.document_languages,
    jobs.repeated_passages,
    jobs.token_counts,
    jobs.document_quality,
    jobs.packed_pieces,
    jobs.near_copies,
    jobs.page_texts,
    jobs.document_shards,
    corpus_pipeline.run,
]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_input(get_sample_data_dir(), "documents")
    }


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    for name in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_table(f"{get_sample_data_dir()}/{name}").slice(0, 0),
            tmp_path / name,
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_exact_dedup_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        conn.register(
            "documents", pq.read_table(f"{get_sample_data_dir()}/documents.parquet")
        )
        expected = conn.sql(
            Path(jobs.__file__).with_name("exact_copies.sql").read_text()
        ).to_arrow_table()
    assert_same_rows(jobs.exact_copies(spark, get_sample_data_dir()), expected)


def test_bpe_round_trip_hashes_token_ids_and_decoded_bytes(spark, texts):
    encode = load_reference_encoder(RANKS)
    assert to_row_counter(jobs.bpe_round_trip(spark, get_sample_data_dir())) == Counter(
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text))).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    )


def test_repeated_passages_match_brute_force(spark, texts):
    expected = Counter()
    passages = dict(zip(texts, brute_force.repeated_passages(list(texts.values()), 51)))
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.repeated_spans(list(texts.values()), 400)
    ):
        data = text.encode()
        removed_bytes = sum(end - begin for begin, end in spans)
        duplicate_length = sum(end - begin for begin, end in passages[doc_id])
        expected[
            doc_id,
            len(data),
            removed_bytes,
            len(spans),
            sha256(brute_force.remove_spans(data, spans)),
            duplicate_length,
        ] += 1
    assert (
        to_row_counter(jobs.repeated_passages(spark, get_sample_data_dir())) == expected
    )


def test_passage_over_fifty_words_is_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in [("a", 51), ("b", 50)]
    )
    rows = [
        (1, f"one {over_limit} two"),
        (2, f"six\n{over_limit}"),
        (3, f"one {at_limit} two"),
        (4, at_limit),
        (5, generate_text(1, 200)),
    ]
    table(spark, rows, clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_row_counter(jobs.repeated_passages(spark, str(tmp_path))) == Counter(
        (
            doc_id,
            len(text),
            0,
            0,
            sha256(text.encode()),
            len(over_limit) * (doc_id <= 2),
        )
        for doc_id, text in rows
    )


def test_packed_piece_checksums_match_token_ids(spark, texts):
    encode = load_reference_encoder(WORDS)
    pieces = jobs.packed_pieces(spark, get_sample_data_dir()).collect()
    token_ids = {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        packed = b"".join(
            token.to_bytes(4, "little")
            for token in token_ids[doc_id][start : start + length]
        )
        assert (checksum, doc_tokens) == (zlib.crc32(packed), len(token_ids[doc_id]))
    total_capacity = 2048 * len({piece["sequence_id"] for piece in pieces})
    assert (
        0.98 * total_capacity
        < sum(piece["length"] for piece in pieces)
        == sum(map(len, token_ids.values()))
    )


def test_language_detection_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input(get_sample_data_dir("sf0.01"), "documents")
    }
    held_out = (
        jobs.document_languages(spark, get_sample_data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) > 0.97 * len(held_out)


def test_quality_predictions_match_labels(spark):
    labels_df = spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/labels.parquet")
    predictions_df = (
        jobs.document_quality(spark, get_sample_data_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rate = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate[1] > 0.97 and pass_rate[0] < 0.1


def test_each_pipeline_stage_handles_edge_case_rows(spark):
    passage = generate_text(90, 55)
    duplicate_rows = [
        (30, generate_text(20, 200).upper()),
        (31, apply_random_edits(generate_text(100, 200), 1, 0)),
        (32, f"{generate_text(21, 60)}\n{passage}"),
    ]
    clean_rows = [
        (100 + seed, generate_text(100 + seed, 200), "en") for seed in range(8)
    ]
    docs_df = table(
        spark,
        [
            *make_edge_case_rows(),
            *duplicate_rows,
            (33, f"{passage}\t{generate_text(22, 60)}"),
            *clean_rows,
        ],
    )
    docs_df, dropped_ids = docs_df.withColumn("n_chars", F.lit(None).cast("long")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in to_row_counter(input_df, "doc_id")
                - to_row_counter(docs_df, "doc_id")
            }
        )
    assert dropped_ids == [
        {1, 2, 3, 9, 10, 11, 30, None, -(2**62)},
        {4, 6},
        {100},
        set(),
    ]
    trimmed_texts = [f"{generate_text(21, 60)}\n", f"\t{generate_text(22, 60)}"]
    assert to_row_counter(
        docs_df.filter("doc_id IN (32, 33)"), "text", "n_chars"
    ) == Counter((text, len(text)) for text in trimmed_texts)
    encode = load_reference_encoder(WORDS)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    assert pieces_df.agg(F.sum("length")).first()[0] == sum(
        len(encode(row["text"])) + 1 for row in docs_df.collect()
    )
