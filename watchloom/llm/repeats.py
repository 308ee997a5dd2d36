"""Suffix-array deduplication: find every byte that belongs to a long repeated substring.

Suffixes are sorted only within small shards. Merging the shards' Burrows-Wheeler transforms yields the common
prefixes of adjacent suffixes, and from those the ranges of repeated windows. A whole corpus is too large to merge in
one task, so two lossless steps first partition the work:

1. A window cannot be repeated if it contains a unique n-gram. Counting a content-defined sample of n-grams across
   the corpus narrows the search to candidate regions that may contain a repeated window.
2. Identical windows have the same anchor, the minimum hash of their n-grams. Candidate regions are split into
   segments of windows that share an anchor, and all segments with the same anchor go to the same merge.

Duplicate segments are counted instead of being indexed again. A skewed anchor that still has too much text, as happens
at the edges of a passage shared by many documents, is split by resegmenting with longer n-grams.
Hash collisions only add work and never change the result, because the merge decides what is repeated.

A duplicated passage of short words can be shorter than a byte window. To report those too, word windows can go through
the same two steps in the same pass. They have no fixed byte length to merge on, so they are compared directly.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import is_true, union_all
from watchloom.llm import bwt
from watchloom.llm.arrays import (
    hash_strings,
    mix,
    offsets_of,
    pack,
    ranges,
    run_starts,
    unpack,
)
from watchloom.llm.corpus import (
    Store,
    let,
    row_key_columns,
    store,
    temporary_store,
    iter_text_chunks,
    text_or_empty,
)
from watchloom.llm.shards import Shards, compute_num_partitions
from watchloom.operators.joins import null_safe_join, join_skewed, never_broadcast

# Target amount of text per merge, and the maximum for a single anchor.
MERGE_BYTES = 1 << 19
MAX_LENGTH = 1 << 14

_GRAM_BYTES = 32
_GRAM_WORDS = 5
_SAMPLES_PER_WINDOW = 12
_SEGMENT_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_ROW_KEY = ["doc_id", "text_hash"]
_ANCHOR_KEY = ["anchor", "in_words"]
_EXCERPT_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start BIGINT, text BINARY"
_SEGMENT_SCHEMA = f"{_EXCERPT_SCHEMA}, anchor BIGINT, in_words BOOLEAN"


class _WindowConfig(NamedTuple):
    """Settings for windows of ``length`` bytes or words, anchored by the minimum hash of n-grams of size ``gram``."""

    length: int
    gram: int
    in_words: bool = False


def _sample_ngrams(
    data: np.ndarray, offsets: np.ndarray, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of n-grams sampled by their leading bytes, so all occurrences are treated alike."""
    words = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    threshold = (2**64 - 1) // max(1, length // _SAMPLES_PER_WINDOW)
    # Left-shifting a little-endian word drops the bytes past the end of the n-gram.
    unused_bits = [
        8 * max(0, offset + 8 - ngram_size) for offset in range(0, ngram_size, 8)
    ]
    positions = np.flatnonzero(
        words * ((_HASH_MULTIPLIER << unused_bits[0]) % 2**64) <= threshold
    )
    positions = positions[
        positions + ngram_size <= offsets[np.searchsorted(offsets, positions, "right")]
    ]
    hashes = np.zeros(len(positions), np.uint64)
    for word_idx, shift in enumerate(unused_bits):
        hashes = mix(hashes + (words[positions + 8 * word_idx] << shift))
    return positions, hashes


def _extract_excerpts(
    rows: pa.Table, base_offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Return ``(doc_id, text_hash, start, text)`` for byte ranges of the rows' concatenated texts.

    ``base_offsets`` holds the position of each row's text within its document.
    """
    data, offsets = unpack(rows["text"])
    # Copy to bytes because Arrow never releases the memory views passed to it.
    row_idx = np.searchsorted(offsets, begins, "right") - 1
    buffer = data.tobytes()
    texts = pa.array(
        [buffer[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
        pa.binary(),
    )
    starts = pa.array(base_offsets[row_idx] + begins - offsets[row_idx])
    return (
        rows.select(_ROW_KEY)
        .take(row_idx)
        .append_column("start", starts)
        .append_column("text", texts)
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in a logarithmic number of passes over overlapping halves."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in the concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _word_ngram_bounds(
    data: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the n-grams of ``words`` words within each of the concatenated texts."""
    begins, ends = _word_bounds(data, offsets)
    word_offsets = np.searchsorted(begins, offsets)
    first_word_idx = ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - words + 1, 0)
    )
    return begins[first_word_idx], ends[first_word_idx + words - 1]


def _split_into_segments(regions: pa.Table, config: _WindowConfig) -> pa.Table:
    """Split text regions into segments of at most ``config.length`` consecutive windows with the same anchor."""
    length, ngram_size, in_words = config
    tables = [regions.slice(0, 0).append_column("anchor", pa.array([], pa.int64()))]
    for chunk in iter_text_chunks(regions.to_batches(), _SEGMENT_CHUNK_BYTES):
        data, offsets = unpack(chunk["text"])
        if in_words:
            word_begins, word_ends = _word_bounds(data, offsets)
            sizes = word_ends - word_begins
            data = hash_strings(
                pack(data[ranges(word_begins, sizes)], offsets_of(sizes))
            )
            offsets = np.searchsorted(word_begins, offsets)
        hashes = mix(
            _rolling_reduce(
                data.astype(np.uint64),
                ngram_size,
                lambda left, right: mix(left + _HASH_MULTIPLIER) + right,
            )
        )
        counts = np.diff(offsets) - length + 1
        windows = ranges(offsets[:-1], counts)
        anchors = _rolling_reduce(hashes, length - ngram_size + 1, np.minimum)[windows]
        window_idx = np.arange(len(windows))
        is_first = run_starts(anchors)
        is_first[offsets_of(counts)[:-1]] = True
        is_first = (
            window_idx - np.maximum.accumulate(window_idx * is_first)
        ) % length == 0
        begins = windows[is_first]
        ends = windows[np.roll(is_first, -1)] + length
        if in_words:
            begins = word_begins[begins]
            ends = word_ends[ends - 1]
        excerpts = _extract_excerpts(
            pa.table(chunk), chunk["start"].to_numpy(), begins, ends
        )
        tables.append(
            excerpts.append_column("anchor", pa.array(anchors[is_first].view(np.int64)))
        )
    segments = pa.concat_tables(tables)
    return segments.append_column("in_words", pa.repeat(in_words, len(segments)))


def _find_candidate_segments(
    docs: DataFrame, length: int, configs: Sequence[_WindowConfig]
) -> DataFrame:
    """Segment every region that is at least one window long and contains no globally unique sampled n-gram."""
    ngram_size = min(
        _GRAM_BYTES,
        *(
            2 * config.length - 1 if config.in_words else config.length
            for config in configs
        ),
    )

    def count_ngrams(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _sample_ngrams(*unpack(shard["text"]), length, ngram_size)[1],
            return_counts=True,
        )

    def segment_regions(
        shard: pa.Table, begins: np.ndarray, ends: np.ndarray, config: _WindowConfig
    ) -> pa.Table:
        if config.in_words:
            word_begins, word_ends = _word_bounds(*unpack(shard["text"]))
            begins = np.searchsorted(word_begins, begins)
            ends = np.searchsorted(word_ends, ends, "right")
        fits_window = ends - begins >= config.length
        begins = begins[fits_window]
        ends = ends[fits_window]
        if config.in_words:
            begins = word_begins[begins]
            ends = word_ends[ends - 1]
        return _split_into_segments(
            _extract_excerpts(shard, np.zeros(len(shard), int), begins, ends), config
        )

    def segment_shard(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        data, offsets = unpack(shard["text"])
        positions, hashes = _sample_ngrams(data, offsets, length, ngram_size)
        unique_positions = positions[
            totals[np.unique(hashes, return_inverse=True)[1]] == 1
        ]
        begins = np.sort(np.concatenate([offsets[:-1], unique_positions + 1]))
        ends = np.sort(np.concatenate([offsets[1:], unique_positions + ngram_size - 1]))
        return pa.concat_tables(
            [segment_regions(shard, begins, ends, config) for config in configs]
        )

    return Shards.of(docs).map_with_totals(count_ngrams, segment_shard, _SEGMENT_SCHEMA)


def _resegment(segments: DataFrame, configs: Sequence[_WindowConfig]) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for config in configs:
                matching_rows = chunk.filter(
                    pc.equal(chunk["in_words"], config.in_words)
                ).drop_columns("in_words")
                yield from _split_into_segments(
                    pa.table(matching_rows), config
                ).to_batches()

    return segments.select(*_ROW_KEY, "start", "text", "in_words").mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )


def _find_repeated_word_ngrams(
    texts: pa.Array, copies: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeated windows of ``words`` words. This is the word-level equivalent of :func:`bwt.repeated_windows`."""
    data, offsets = unpack(texts)
    begins, ends = _word_ngram_bounds(data, offsets, words)
    row_idx = np.searchsorted(offsets, begins, "right") - 1
    buffer = data.tobytes()
    code_by_ngram = {}
    bounds = zip(begins.tolist(), ends.tolist())
    codes = np.array(
        [
            code_by_ngram.setdefault(buffer[begin:end], len(code_by_ngram))
            for begin, end in bounds
        ],
        np.int64,
    )
    repeated_idx = np.flatnonzero(np.bincount(codes, copies[row_idx])[codes] > 1)
    is_first = run_starts(repeated_idx - np.arange(len(repeated_idx))) | run_starts(
        row_idx[repeated_idx]
    )
    first = repeated_idx[is_first]
    last = repeated_idx[np.roll(is_first, -1)]
    return (
        row_idx[first],
        begins[first] - offsets[row_idx[first]],
        ends[last] - offsets[row_idx[first]],
    )


def _merge_by_anchor(
    distinct_segments: DataFrame, n_merges: int, configs: Sequence[_WindowConfig]
) -> DataFrame:
    """Return the repeated ranges of each distinct segment as ``(anchor, in_words, digest, begin, end)``."""
    lengths = {config.in_words: config.length for config in configs}

    def find_group_repeats(group: pa.Table) -> pa.Table:
        group, in_words = group.sort_by("anchor"), group["in_words"][0].as_py()
        find_ranges = _find_repeated_word_ngrams if in_words else bwt.repeated_windows
        row_idx, begin, end = find_ranges(
            group["text"].combine_chunks(),
            group["copies"].to_numpy(),
            lengths[in_words],
        )
        matches = group.select([*_ANCHOR_KEY, "digest"]).take(row_idx)
        return matches.append_column("begin", pa.array(begin)).append_column(
            "end", pa.array(end)
        )

    grouped = distinct_segments.withColumn(
        "merge", F.pmod(F.xxhash64("anchor"), F.lit(n_merges))
    )
    # Repartition explicitly: merging costs far more per byte than Spark assumes when it coalesces small partitions.
    grouped = grouped.repartition(
        compute_num_partitions(distinct_segments, n_merges, 16), "merge"
    ).groupBy("merge", "in_words")
    return grouped.applyInArrow(
        find_group_repeats,
        "anchor BIGINT, in_words BOOLEAN, digest BINARY, begin BIGINT, end BIGINT",
    )


def _find_repeated_ranges(
    docs: DataFrame,
    length: int,
    words: int | None,
    merge_bytes: int,
    materialize: Store,
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(doc_id, text_hash, in_words, begin, end)``. Each repeated window lies in one range."""
    configs = [_WindowConfig(length, min(_GRAM_BYTES, length))]
    if words is not None:
        configs.append(_WindowConfig(words, min(_GRAM_WORDS, words), in_words=True))
    segments = _find_candidate_segments(docs, length, configs)
    while segments is not None:
        occurrences = materialize(
            segments.withColumn("digest", F.unhex(F.sha2("text", 256)))
        )
        distinct_segments = materialize(
            occurrences.groupBy(*_ANCHOR_KEY, "digest", "text").agg(
                F.count("*").alias("copies")
            )
        )
        anchor_sizes = distinct_segments.groupBy(*_ANCHOR_KEY).agg(
            F.sum(F.length("text")).alias("bytes")
        )
        bytes_by_config = [
            F.when(F.col("in_words") == config.in_words, F.col("bytes")).otherwise(0)
            for config in configs
        ]
        total_bytes, max_bytes = anchor_sizes.agg(
            F.array_max(F.array(*map(F.sum, bytes_by_config))), F.max("bytes")
        ).first()
        segments = None
        if (
            total_bytes
            and max_bytes > merge_bytes
            and any(config.gram < config.length for config in configs)
        ):
            skewed_anchors = materialize(
                anchor_sizes.filter(F.col("bytes") > merge_bytes).select(*_ANCHOR_KEY)
            )
            distinct_segments = join_skewed(
                distinct_segments, skewed_anchors, _ANCHOR_KEY, "left_anti"
            )
            configs = [
                config._replace(gram=config.length - (config.length - config.gram) // 8)
                for config in configs
            ]
            segments = _resegment(
                join_skewed(occurrences, skewed_anchors, _ANCHOR_KEY, "left_semi"),
                configs,
            )
        segment_ranges = _merge_by_anchor(
            distinct_segments,
            compute_num_partitions(docs, total_bytes or 0, merge_bytes),
            configs,
        )
        doc_ranges = occurrences.drop("text").join(
            segment_ranges.hint("merge"), [*_ANCHOR_KEY, "digest"]
        )
        yield doc_ranges.selectExpr(
            *_ROW_KEY,
            "in_words",
            "int(start + begin) AS begin",
            "int(start + end) AS end",
        )


def _extract_short_ngrams(rows: pa.Table, words: int, length: int) -> pa.Table:
    """Return an excerpt for every n-gram of ``words`` words that is shorter than ``length`` bytes."""
    begins, ends = _word_ngram_bounds(*unpack(rows["text"]), words)
    is_short = ends - begins < length
    return _extract_excerpts(
        rows, np.zeros(len(rows), int), begins[is_short], ends[is_short]
    )


def _find_repeated_short_ngrams(
    docs: DataFrame, words: int, length: int, materialize: Store
) -> DataFrame:
    """Return ``(doc_id, text_hash, begin, end)`` for repeated n-grams of ``words`` words shorter than a byte window."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _SEGMENT_CHUNK_BYTES):
            yield from _extract_short_ngrams(
                pa.table(chunk), words, length
            ).to_batches()

    ngrams = docs.select(
        *row_key_columns(), text_or_empty().cast("binary").alias("text")
    ).mapInArrow(extract_ngrams, _EXCERPT_SCHEMA)
    bounds = ["int(start) AS begin", "int(start + length(text)) AS end"]
    ngrams = materialize(
        ngrams.selectExpr(*_ROW_KEY, *bounds, "unhex(sha2(text, 256)) AS digest")
    )
    repeated = ngrams.groupBy("digest").count().filter("count > 1").select("digest")
    return join_skewed(ngrams, never_broadcast(repeated), ["digest"], "left_semi").drop(
        "digest"
    )


def _normalize_nested_ranges(ranges: Column) -> Column:
    """Remove nesting from sorted ranges by sorting their ends independently. The result covers the same bytes."""
    return F.zip_with(
        ranges,
        F.sort_array(ranges["end"]),
        lambda span, end: span.withField("end", end),
    )


def _merge_overlapping_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. They must be sorted and not nested, so that their ends are sorted too."""
    begins = F.filter(
        ranges, lambda span, i: ~is_true(span["begin"] <= F.get(ranges, i - 1)["end"])
    )
    ends = F.filter(
        ranges, lambda span, i: ~is_true(span["end"] >= F.get(ranges, i + 1)["begin"])
    )
    return F.zip_with(
        begins, ends, lambda first, last: first.withField("end", last["end"])
    )


def _with_spans(
    docs: DataFrame,
    passthrough_cols: list[Column],
    length: int,
    merge_bytes: int,
    words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, the ``passthrough_cols``, ``spans`` and ``passages`` for every row.

    Repeated n-grams of ``words`` words count as spans. Those of ``passage_words`` words are reported separately,
    as passages.
    """
    if not 0 < length <= MAX_LENGTH:
        raise ValueError(
            f"The length of a repeat must be between 1 and {MAX_LENGTH} bytes"
        )
    if any(count is not None and count < 1 for count in (words, passage_words)):
        raise ValueError("A repeat must have at least one word")

    def collect_ranges(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.struct("begin", "end"))))

    with temporary_store(docs.sparkSession) as materialize:
        repeats, sorted_ranges = union_all(
            _find_repeated_ranges(docs, length, passage_words, merge_bytes, materialize)
        ), F.col("ranges")
        if words is not None:
            short_repeats = _find_repeated_short_ngrams(
                docs, words, length, materialize
            ).withColumn("in_words", F.lit(False))
            repeats, sorted_ranges = repeats.unionByName(
                short_repeats
            ), _normalize_nested_ranges(sorted_ranges)
        in_words = F.col("in_words")
        doc_ranges = repeats.groupBy(*_ROW_KEY).agg(
            collect_ranges(~in_words).alias("ranges"),
            collect_ranges(in_words).alias("runs"),
        )
        passages = let(F.col("runs"), _merge_overlapping_ranges).alias("passages")
        spans = store(
            doc_ranges.select(
                *_ROW_KEY,
                let(sorted_ranges, _merge_overlapping_ranges).alias("spans"),
                passages,
            )
        )
    joined = null_safe_join(
        docs.select(*row_key_columns(), *passthrough_cols),
        never_broadcast(spans),
        _ROW_KEY,
        "left",
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "passages")}
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans`` as a string, which may not be valid UTF-8."""
    begins = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["begin"], F.length(data))
    parts = F.zip_with(
        begins,
        ends,
        lambda begin, end: F.substring(data, begin + 1, end - begin).cast("string"),
    )
    return F.array_join(parts, "")


def _expand_to_char_boundaries(data: Column, span: Column) -> Column:
    """Expand the span so that it does not split a multibyte UTF-8 character."""

    def find_boundary(position: Column, step: int) -> Column:
        candidates = [position + step * distance for distance in range(4)]
        is_continuation = [
            F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            & (pos > 0)
            for pos in candidates
        ]
        return F.coalesce(
            *(
                F.when(~mid_char, pos)
                for mid_char, pos in zip(is_continuation, candidates)
            ),
            position,
        )

    return F.struct(
        find_boundary(span["begin"], -1).alias("begin"),
        find_boundary(span["end"], 1).alias("end"),
    )


def find_repeats(
    docs: DataFrame,
    length: int = 400,
    merge_bytes: int = MERGE_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for every row: its repeated UTF-8 byte ranges and the remaining bytes.

    A byte is repeated if it belongs to a substring of ``length`` bytes that also occurs elsewhere in the input, either
    in the same row (overlaps included) or in another. Every occurrence is removed, so duplicate rows lose all their
    text. Substrings never cross row boundaries. ``spans`` are sorted, maximal ``(begin, end)`` ranges. Texts that are
    null, empty or shorter than ``length`` have none. IDs may be null or duplicated.

    If ``words`` is set, a ``passages`` column is appended. It is like ``spans``, but covers repeated n-grams of that
    many words, delimited by ASCII whitespace, regardless of byte length. Passages affect neither ``spans`` nor ``kept``.
    """
    rows = _with_spans(
        docs,
        [text_or_empty().cast("binary").alias("data")],
        length,
        merge_bytes,
        passage_words=words,
    )
    remaining = (
        _remove_spans(F.col("data"), F.col("spans")).cast("binary").alias("kept")
    )
    rows = rows.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        remaining,
        "passages",
    )
    return rows.drop("passages") if words is None else rows


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    merge_bytes: int = MERGE_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, after expanding them to character boundaries.

    If ``words`` is set, repeated n-grams of that many words, delimited by ASCII whitespace, are also removed regardless
    of byte length. Rows left empty or with only whitespace are dropped. Rows without repeats, including those with
    null text, are unchanged.
    """
    rows = _with_spans(docs, [F.struct("*").alias("row")], length, merge_bytes, words)

    def strip_repeats(data: Column) -> Column:
        return let(
            F.transform("spans", lambda span: _expand_to_char_boundaries(data, span)),
            lambda spans: _remove_spans(data, spans),
        )

    text = F.col("row.text").cast("string")
    has_no_repeats = F.size("spans") == 0
    rows = rows.withColumn(
        "rest",
        F.when(has_no_repeats, text).otherwise(let(text.cast("binary"), strip_repeats)),
    )
    rows = rows.filter(has_no_repeats | F.col("rest").rlike(r"\S"))
    return rows.select(
        F.col("row").withField("text", F.col("rest")).alias("row")
    ).select("row.*")
