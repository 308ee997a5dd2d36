"""Tests for exact, near-duplicate and suffix-array deduplication against brute-force reference implementations."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_pass_through,
    assert_no_python_udfs,
    to_row_counter,
    make_edge_case_rows,
    generate_text,
    table,
)
from watchloom.llm import bwt, exact_dedup, near_dedup, repeats
from watchloom.llm.weighted_minhash import ConsistentWeightedSampler

SKEWED_ROWS = [
    *make_edge_case_rows(),
    *((100 + i, "flood" if i % 3 == 0 else f"text {i // 2}") for i in range(300)),
]
STRINGS = st.lists(st.sampled_from(["a", "b", "abababab", "aaaaaaaa"]), max_size=6).map(
    "".join
)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=3), min_size=1, max_size=4)


def apply_random_edits(text: str, n_edits: int, seed: int, marks: int = 10**9) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(5, len(words), 10), n_edits):
        words[i] = f"edit{rng.randrange(marks)}"
    return " ".join(words)


@pytest.mark.parametrize("heavy_share", [0.001, 0.1, 1.0])
def test_exact_dedup_is_independent_of_heavy_hitter_threshold(
    spark, heavy_share, capsys
):
    expected = []
    for doc_id, text in SKEWED_ROWS:
        group_ids = [
            other_id
            for other_id, other_text in SKEWED_ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    docs = table(spark, SKEWED_ROWS)
    labelled_df = exact_dedup.label_exact_duplicates(docs, heavy_share)
    deduped_df = exact_dedup.drop_exact_duplicates(docs, heavy_share)
    assert to_row_counter(labelled_df) == Counter(expected)
    assert to_row_counter(deduped_df, "doc_id", "text") == Counter(
        {row for row, label in zip(SKEWED_ROWS, expected) if label[3]}
    )
    assert_columns_pass_through(deduped_df, docs)
    assert_no_python_udfs(labelled_df, capsys)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = table(spark, SKEWED_ROWS).selectExpr(
        "doc_id", "coalesce(text, '') AS digest"
    )
    assert to_row_counter(exact_dedup.find_hot_duplicate_groups(digests_df, 0.1)) == {
        ("flood", 397, 100): 1
    }


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    sampler = ConsistentWeightedSampler(bands=400, rows=5, seed=0)
    features = rng.integers(0, 2**64, 600, np.uint64)
    weights_a = rng.uniform(0.5, 4, 600)
    for sigma in (0.1, 0.5, 2):
        weights_b = weights_a * np.exp(rng.normal(0, sigma, 600))
        collision_rate = np.mean(
            sampler.samples(features, weights_a) == sampler.samples(features, weights_b)
        )
        assert collision_rate == pytest.approx(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum(),
            abs=0.035,
        )


@pytest.mark.parametrize(
    "session, block_features", [("spark", 100_000), ("crowded", 1500)]
)
def test_near_duplicate_clusters_match_brute_force(request, session, block_features):
    spark = request.getfixturevalue(session)
    # Variants of each base text straddle the threshold and share edits, so many edges bypass the LSH bucket centres.
    texts = [
        apply_random_edits(generate_text(base_seed, 150), 1 + seed % 5, seed, marks=2)
        for base_seed in range(3)
        for seed in range(40)
    ]
    source_words = generate_text(9, 400).split()
    texts += [
        " ".join(source_words[start : start + 150]) for start in range(0, 250, 10)
    ]
    texts += (
        [generate_text(seed, 100) for seed in range(20, 60)]
        + [generate_text(0, 150)] * 90
        + [generate_text(1, 150).upper()]
    )
    cluster_ids = brute_force.find_near_duplicate_clusters(texts)
    expected = Counter(
        (i, cluster_id, cluster_ids.count(cluster_id), i == cluster_id)
        for i, cluster_id in enumerate(cluster_ids)
    )
    config = near_dedup.MinHashConfig(block_features=block_features)
    assert (
        to_row_counter(
            near_dedup.label_near_duplicates(table(spark, enumerate(texts)), config)
        )
        == expected
    )
    assert len(set(cluster_ids[:120])) > 3 and len(set(cluster_ids[120:145])) == 1


def test_near_dedup_compares_equal_length_template_variants(spark):
    # The first pair has a similarity of about 0.7, the second of about 0.9.
    variants = [(0, "a", 16), (0, "b", 16), (1, "c", 4), (1, "d", 4)]
    texts = [
        " ".join([generate_text(seed, 100), *(f"{prefix}{i}" for i in range(n_words))])
        for seed, prefix, n_words in variants
    ]
    assert brute_force.find_near_duplicate_clusters(texts) == [
        0,
        1,
        2,
        2,
    ] and brute_force.find_near_duplicate_clusters(texts, 0.68) == [0, 0, 2, 2]
    labelled_df = near_dedup.label_near_duplicates(table(spark, enumerate(texts)))
    assert to_row_counter(labelled_df, "doc_id", "class_id") == Counter(
        enumerate([0, 1, 2, 2])
    )


def test_near_dedup_keeps_one_row_per_cluster_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (12, apply_random_edits(generate_text(6, 40_000), 30, 0)),
        (13, "Two words"),
        (14, "two, words!"),
        (15, "two"),
    ]
    docs = table(spark, rows)
    deduped_df = near_dedup.drop_near_duplicates(docs)
    expected = {row for row in rows if row[0] not in (2, 3, 5, 12, 14)} - {(None, None)}
    assert to_row_counter(deduped_df, "doc_id", "text") == Counter(expected)
    assert_columns_pass_through(deduped_df, docs)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(SHARDS, st.integers(1, 30))
def test_bwt_merge_returns_sorted_suffixes_and_lcp_array(shards, depth):
    texts = ["".join(f"{string}\0" for string in strings) for strings in shards]
    transforms = [
        bwt.transform(np.array([ord(char) for char in text], np.uint16))
        for text in texts
    ]
    suffixes = [
        text[start:].split("\0")[0][:depth]
        for text, shard in zip(texts, transforms)
        for start in shard.positions
    ]
    interleave, lcp = bwt.merge([shard.symbols for shard in transforms], depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes) and sorted(interleave) == list(
        range(len(suffixes))
    )
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def test_repeated_windows_counts_duplicate_strings_as_occurrences():
    windows = bwt.repeated_windows(
        pa.array([b"abcd", b"xbcdy", b"\0\xff\0"]), np.array([1, 1, 2]), 3
    )
    assert sorted(zip(*windows)) == [(0, 1, 4), (1, 1, 4), (2, 0, 3)]


def assert_repeats_match(spark, rows: list, length: int, **options) -> None:
    spans_by_doc = brute_force.repeated_spans([text for _, text in rows], length)
    expected = Counter()
    for (doc_id, text), doc_spans in zip(rows, spans_by_doc):
        encoded = (text or "").encode()
        expected[
            doc_id,
            len(encoded),
            tuple(doc_spans),
            brute_force.remove_spans(encoded, doc_spans),
        ] += 1
    assert (
        to_row_counter(repeats.find_repeats(table(spark, rows), length, **options))
        == expected
    )


def test_repeats_on_edge_cases_and_at_length_threshold(spark):
    at_limit = generate_text(30, 200)[:400]
    below_limit = generate_text(31, 200)[:399]
    split_text = generate_text(32, 200)[:500]
    rows = [
        (20, f"1{at_limit}2"),
        (21, f"3{at_limit}4"),
        (22, f"1{below_limit}2"),
        (23, f"3{below_limit}4"),
        (24, "z" * 400),
    ]
    rows += [
        (25, "y" * 401),
        (26, split_text[:250]),
        (27, split_text[250:]),
        (28, split_text),
        (29, "tick tock " * 300),
    ]
    rows += [
        (30, f"{generate_text(33, 90)} between {generate_text(33, 90)}"),
        (31, generate_text(6, 40_000)[90_000:93_000] + at_limit),
    ]
    assert_repeats_match(spark, make_edge_case_rows() + rows, 400)


@pytest.mark.parametrize("length", [5, 13, 40])
def test_repeats_with_small_alphabet(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("abé", k=rng.randint(1, length))) for _ in range(25)]
    assert_repeats_match(
        spark,
        [(i, "".join(rng.choices(parts, k=rng.randint(0, 6)))) for i in range(40)],
        length,
    )


def test_splitting_hot_anchors_preserves_repeats(spark):
    passage = generate_text(40, 30)
    rows = [
        (i, f"{generate_text(i, 12)} {passage} {generate_text(i % 150, 12, 'de')}")
        for i in range(200)
    ]
    assert_repeats_match(spark, rows, 100, merge_bytes=2000)


def assert_passages_match(
    spark, rows: list, length: int, words: int, **options
) -> None:
    doc_ids, texts = zip(*rows)
    spans = brute_force.repeated_spans(texts, length)
    passages = brute_force.repeated_passages(texts, words)
    repeats_df = repeats.find_repeats(
        table(spark, rows), length, words=words, **options
    )
    assert to_row_counter(repeats_df, "doc_id", "spans", "passages") == Counter(
        zip(doc_ids, map(tuple, spans), map(tuple, passages))
    )


def test_passages_on_edge_cases_and_overlapping_texts(spark):
    source_words = generate_text(70, 200, "ru").split()
    rows = [
        (20 + start, " ".join(source_words[start : start + 80]))
        for start in (0, 10, 29, 59, 120)
    ]
    rows += [
        (200, "tick tock " * 3000),
        (201, "z " * 51),
        (202, "y " * 52),
        (203, "\t".join(source_words)),
    ]
    rows += [
        (204, f"{generate_text(71, 55)} between {generate_text(71, 55)}"),
        (205, generate_text(6, 40_000)[90_000:120_000]),
    ]
    assert_passages_match(spark, make_edge_case_rows() + rows, 400, 51)


@pytest.mark.parametrize("length, words", [(13, 1), (40, 3)])
def test_short_passage_occurrences_are_counted_once(spark, length, words):
    rng = random.Random(words)
    rows = [
        (i, "".join(rng.choices("abé  \n", k=rng.randint(0, 120)))) for i in range(40)
    ]
    assert_passages_match(spark, rows, length, words)


def test_splitting_hot_anchors_preserves_passages(spark):
    passage = generate_text(40, 30)
    rows = [
        (i, f"{generate_text(i, 12)} {passage} {generate_text(i % 150, 12, 'de')}")
        for i in range(200)
    ]
    assert_passages_match(spark, rows, 250, 20, merge_bytes=2000)


def test_removes_passages_over_fifty_words_regardless_of_byte_length(spark):
    rng = random.Random(0)
    over_fifty, exactly_fifty, split_text = (
        " ".join(rng.choices("abcdefgh", k=n_words)) for n_words in (51, 50, 52)
    )
    long_passage = f"{generate_text(60, 30)} {over_fifty} {generate_text(61, 30)}"
    affected_rows = [
        (1, f"1 {over_fifty} 2"),
        (2, f"3\n{over_fifty}\t4"),
        (3, over_fifty),
        (4, f"5{long_passage}6"),
        (5, f"7{long_passage}8"),
    ]
    unchanged_rows = [
        (6, f"1 {exactly_fifty} 2"),
        (7, f"3 {exactly_fifty} 4"),
        (8, split_text[:52]),
        (9, split_text[52:]),
        (10, split_text),
        (11, None),
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, affected_rows + unchanged_rows).coalesce(1), "unused"
    )
    assert to_row_counter(deduped_df, "doc_id", "text") == Counter(
        [(1, "1  2"), (2, "3\n\t4"), (4, "56"), (5, "78"), *unchanged_rows]
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text(50, 100)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    rows = [
        (1, f"a ä{passage}é b"),
        (2, f"c Ĥ{passage}è d"),
        (3, passage),
        (4, None),
        (5, " "),
        (None, "short"),
    ]
    docs = table(spark, rows)
    deduped_df = repeats.remove_repeats(docs)
    assert to_row_counter(deduped_df, "doc_id", "text") == Counter(
        [(1, "a  b"), (2, "c  d"), *rows[3:]]
    )
    assert_columns_pass_through(deduped_df, docs)
