"""Span-level language identification for mixed-language text.

Candidate languages for each word are filtered by Unicode script and scored by character n-grams. Viterbi decoding
then assigns a language to every word, with a penalty for each language switch. Training shuffles only counts, and
prediction needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.llm.arrays import offsets_of
from watchloom.llm.corpus import (
    CHUNK_BYTES,
    map_texts,
    broadcast_lazy_singleton,
    iter_text_chunks,
    prepare_text_rows,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = 4
NGRAM_HASH_BITS = 17

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters share a fallback script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
_NO_LETTER, _OTHER_SCRIPT = 0, len(SCRIPTS) + 1
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + _OTHER_SCRIPT + 1

# Minimum fraction of a language's letters that a script must account for to count as one of its scripts.
_MIN_SCRIPT_FRACTION = 0.02
# Interpolation weight of the cross-language mean n-gram frequency. Bounds the penalty for unseen n-grams.
_SMOOTHING = 0.05
_EXCLUDED_SCORE = -1000.0


class LanguageModel(NamedTuple):
    """Feature counts with one row per language: hashed n-gram counts followed by letter counts per script."""

    languages: list[str]
    counts: np.ndarray


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Ids start at 1, and non-letters map to 0."""
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on each whitespace character, keeping empty tokens so that offsets can be derived from token lengths."""
    return pc.split_pattern(
        pc.replace_substring_regex(texts, r"[\t-\r\x{3000}]", " "), " "
    )


def _extract_char_features(
    words: pa.Array, script_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Concatenate lowercased, space-prefixed words and return word offsets plus per-position scripts and n-grams.

    An n-gram may start or end with a space. N-grams that cross a word boundary map to feature 0, the null feature.
    """
    joined_text = " ".join(
        ["", *pc.utf8_lower(words).to_numpy(zero_copy_only=False), " " * NGRAM_ORDERS]
    )
    offsets = offsets_of(pc.utf8_length(words).to_numpy() + 1)
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    n_chars = offsets[-1]
    scripts = script_table[code_points]
    code_points = code_points * ((scripts != _NO_LETTER) | (code_points > 0x7F))
    ngrams = []
    hashes = np.zeros(n_chars, np.uint32)
    is_within_word = np.ones(n_chars, bool)
    for shift in range(NGRAM_ORDERS):
        last_chars = code_points[shift : shift + n_chars]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars + 1) * 0x9E3779B1
        is_blank = (code_points[:n_chars] | last_chars) == 0 if shift < 2 else False
        ngrams.append(
            (hashes >> (32 - NGRAM_HASH_BITS))
            * (is_within_word & ~np.asarray(is_blank))
        )
        is_within_word &= (last_chars != 0) | (shift == 0)
    return offsets, scripts[:n_chars], ngrams


def train(labelled_docs: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Languages with no letters are dropped."""
    labelled_docs = prepare_text_rows(
        labelled_docs.filter("lang IS NOT NULL"), [F.col("lang").cast("string")]
    )
    languages = sorted(
        row[0]
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_FEATURES))
        script_table = _build_script_table()
        for chunk in iter_text_chunks(batches):
            for language in chunk["lang"].unique():
                word_counts = (
                    _split_words(
                        chunk["text"].filter(pc.equal(chunk["lang"], language))
                    )
                    .flatten()
                    .value_counts()
                )
                offsets, scripts, ngrams = _extract_char_features(
                    word_counts.field("values"), script_table
                )
                weights = np.repeat(
                    word_counts.field("counts").to_numpy().astype(float),
                    np.diff(offsets),
                )
                for features in [*ngrams, scripts + np.int64(_NUM_NGRAM_BUCKETS)]:
                    counts[languages.index(language.as_py())] += np.bincount(
                        features, weights, _NUM_FEATURES
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    totals = (
        labelled_docs.mapInArrow(count_features, "cell BIGINT, count DOUBLE")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    rows_with_letters = np.flatnonzero(counts[:, _NUM_NGRAM_BUCKETS + 1 :].any(axis=1))
    return LanguageModel(
        [languages[row] for row in rows_with_letters], counts[rows_with_letters]
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch of word sequences and return the start word index and label of each span, in order.

    ``scores`` has one row per word and one column per label. Ties prefer the current label, then the lowest.
    """
    lengths = np.diff(offsets)
    path_scores = scores.copy()
    sequence_starts = offsets[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    is_span_start = np.ones(scores.shape, bool)
    step_scores = path_scores[sequence_starts[: active_counts[0]]]
    for step, n_active in enumerate(active_counts[1:-1].tolist(), 1):
        step_scores = step_scores[:n_active]
        word_indices = sequence_starts[:n_active] + step
        relative_scores = step_scores - step_scores.max(axis=1, keepdims=True)
        is_span_start[word_indices] = relative_scores < -penalty
        path_scores[word_indices] = step_scores = scores.take(
            word_indices, axis=0
        ) + np.maximum(relative_scores, -penalty)

    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(path_scores), dtype=np.int32)[:, None]
    )
    start_labels = np.full(len(path_scores), -1)
    first, last = offsets[:-1], offsets[1:] - 1
    while (is_active := last >= first).any():
        first, last = first[is_active], last[is_active]
        labels = path_scores[last].argmax(axis=1)
        start_labels[backpointers[last, labels]] = labels
        last = backpointers[last, labels] - 1
    span_starts = np.flatnonzero(start_labels >= 0)
    return span_starts, start_labels[span_starts]


class _LanguageLabeller:
    def __init__(
        self, languages: list[str], counts: np.ndarray, penalty: float
    ) -> None:
        self.names = pa.array([*languages, UNDETERMINED])
        self.penalty = penalty
        self.script_of = _build_script_table()
        ngram_counts = counts[:, 1:_NUM_NGRAM_BUCKETS].T
        letter_counts = counts[:, _NUM_NGRAM_BUCKETS + 1 :].T
        freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1) + 1e-9
        log_ratios = (
            np.log(
                (1 - _SMOOTHING) * freqs / freqs.mean(axis=1, keepdims=True)
                + _SMOOTHING
            )
            / NGRAM_ORDERS
        )
        self.evidence = np.ascontiguousarray(np.pad(log_ratios, [(1, 0), (0, 0)]))
        self.is_foreign = np.pad(
            letter_counts < _MIN_SCRIPT_FRACTION * letter_counts.sum(axis=0),
            [(1, 0), (0, 0)],
        )

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word letter counts and scores. Only languages with the fewest script mismatches are candidates."""
        offsets, scripts, ngrams = _extract_char_features(words, self.script_of)
        starts = offsets[:-1]
        script_mismatches = np.add.reduceat(
            self.is_foreign.take(scripts, axis=0), starts, dtype=np.int32
        )
        scores = np.add.reduceat(
            sum(self.evidence.take(features, axis=0) for features in ngrams), starts
        )
        scores[script_mismatches > script_mismatches.min(axis=1, keepdims=True)] = (
            -np.inf
        )
        letter_counts = np.add.reduceat(scripts != _NO_LETTER, starts, dtype=np.int64)
        return letter_counts, np.maximum(
            scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE
        )

    def label(self, texts: pa.Array) -> list[pa.Array]:
        tokens = _split_words(texts)
        words = tokens.flatten().dictionary_encode()
        token_offsets = tokens.offsets.to_numpy()
        letter_counts, scores = self.score_words(words.dictionary)
        codes = words.indices.to_numpy()
        char_offsets = offsets_of(
            pc.utf8_length(words.dictionary).to_numpy()[codes] + 1
        )
        word_indices = np.flatnonzero(letter_counts[codes])
        letter_counts = letter_counts[codes[word_indices]]
        scores = scores.take(codes[word_indices], axis=0)
        offsets = np.searchsorted(word_indices, token_offsets)

        starts, labels = viterbi(scores, offsets, self.penalty)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        span_letters = np.add.reduceat(letter_counts, starts)
        span_scores = np.add.reduceat(scores, starts, dtype=float)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        assigned_letters, expected_letters = np.zeros((2, len(texts), scores.shape[1]))
        np.add.at(assigned_letters, (doc_indices, labels), span_letters)
        np.add.at(
            expected_letters,
            doc_indices,
            span_letters[:, None]
            * (likelihoods / likelihoods.sum(axis=1, keepdims=True)),
        )
        dominant_labels = assigned_letters.argmax(axis=1)
        total_letters = assigned_letters.sum(axis=1)

        doc_starts = char_offsets[token_offsets[doc_indices]]
        begin = char_offsets[word_indices[starts]] - doc_starts
        end = (
            char_offsets[word_indices[np.append(starts, len(word_indices))[1:] - 1] + 1]
            - 1
            - doc_starts
        )
        spans = pa.StructArray.from_arrays(
            [begin, end, self.names.take(labels)], ["begin", "end", "lang"]
        )
        return [
            self.names.take(
                np.where(total_letters > 0, dominant_labels, len(self.names) - 1)
            ),
            expected_letters[np.arange(len(texts)), dominant_labels]
            / np.maximum(total_letters, 1),
            pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans),
        ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, spans)`` for every row, including duplicates, based only on its full text.

    ``spans`` are ``(begin, end, lang)`` in code points, from the first to the last word of each single-language run.
    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name, and ``score`` is the
    expected fraction of letters in that language. A text that is null or has no letters gets ``und``, score 0 and no
    spans, as does every text if the model has no languages.
    """
    spans_type = "ARRAY<STRUCT<begin: BIGINT, end: BIGINT, lang: STRING>>"
    if not model.languages:
        default_columns = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "spans": F.array().cast(spans_type),
        }
        return docs.select("doc_id").withColumns(default_columns)
    get_labeller = broadcast_lazy_singleton(
        docs.sparkSession, _LanguageLabeller, *model, switch_penalty
    )
    # Memory per chunk scales with words x languages, so use smaller chunks when there are more languages.
    chunk_bytes = 8 * CHUNK_BYTES // max(len(model.languages), 4)
    output_schema = f"lang_pred STRING, score DOUBLE, spans {spans_type}"
    return map_texts(
        prepare_text_rows(docs, ["doc_id"]),
        lambda texts: get_labeller().label(texts),
        output_schema,
        chunk_bytes,
    )
