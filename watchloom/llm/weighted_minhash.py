"""Weighted MinHash: TF-IDF vectors of word shingles, consistent weighted sampling and weighted Jaccard similarity."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchloom.llm.arrays import hash_strings, mix, offsets_of, ranges, unpack

_DRAW_BITS = 12
_FEATURES_PER_BLOCK = 256


class Shingles(NamedTuple):
    """Shingle counts for a batch of texts, in compressed sparse row (CSR) format.

    ``hashes`` holds the sorted distinct shingle hashes. ``offsets`` delimits each text's ``codes`` (indices into
    ``hashes``) and ``counts``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, size: int) -> Self:
        """Build shingles from texts given as bytes. A text with fewer than ``size`` words, even zero, yields one shingle.

        Words are split on ASCII whitespace, lowercased and stripped of surrounding punctuation.
        """
        decoded_texts = pa.array(
            [text.strip().decode(errors="replace") for text in texts.to_pylist()],
            pa.string(),
        )
        words_by_text = pc.ascii_split_whitespace(decoded_texts)
        words = words_by_text.flatten().dictionary_encode()
        lengths = words_by_text.value_lengths().to_numpy()
        normalized = pc.utf8_lower(pc.utf8_trim(words.dictionary, string.punctuation))
        word_hashes = hash_strings(
            pc.if_else(pc.equal(normalized, ""), words.dictionary, normalized)
        )

        starts = offsets_of(np.maximum(lengths, size))
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], lengths)] = word_hashes[words.indices.to_numpy()]
        rolling_hashes = np.zeros(len(padded) - size + 1, np.uint64)
        for step in range(size):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        shingles_per_text = np.diff(starts) - size + 1
        hashes, codes = np.unique(
            mix(rolling_hashes[ranges(starts[:-1], shingles_per_text)]),
            return_inverse=True,
        )
        entries, counts = np.unique(
            np.repeat(np.arange(len(texts)), shingles_per_text) << 32 | codes,
            return_counts=True,
        )
        return cls(
            hashes,
            np.searchsorted(entries, np.arange(len(texts) + 1) << 32),
            entries & 0xFFFFFFFF,
            counts,
        )


def compute_scaled_idf(doc_counts: np.ndarray, n_docs: int) -> np.ndarray:
    """Return ``log(n_docs / doc_counts)``, scaled from 1 (shingle in every document) to 2 (shingle in only one).

    Without scaling, shingles shared by many near-duplicates would weigh so little that a few edits would dominate.
    """
    return 1 + np.log(n_docs / doc_counts) / np.log(max(n_docs, 2))


class ConsistentWeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010), with ``bands`` LSH bands of ``rows`` samples each.

    Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. The three random
    values per feature and sample come from three precomputed tables, each indexed by different bits of the feature.
    """

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _DRAW_BITS, bands * rows)
        draws = [
            rng.gamma(2, size=shape),
            np.log(rng.gamma(2, size=shape)),
            rng.random(shape),
        ]
        self.bands = bands
        self.tables = [table.astype(np.float32) for table in draws]

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the minimum ``ln a`` for each sample, which identifies the selected feature and its step ``t``."""
        min_log_a = np.full(self.tables[0].shape[1], np.inf, np.float32)
        table_indices = [
            (features >> _DRAW_BITS * part).astype(np.int64) % (1 << _DRAW_BITS)
            for part in range(3)
        ]
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(features), _FEATURES_PER_BLOCK):
            block = slice(start, start + _FEATURES_PER_BLOCK)
            r, log_c, beta = (
                table.take(indices[block], axis=0)
                for table, indices in zip(self.tables, table_indices)
            )
            t = np.floor(log_weights[block] / r + beta)
            np.minimum(
                min_log_a, (log_c - r * (t - beta + 1)).min(axis=0), out=min_log_a
            )
        return min_log_a

    def buckets(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band by hashing the band's index and samples."""
        samples = self.samples(features, weights).view(np.uint32)
        indexed_samples = np.arange(len(samples), dtype=np.uint64) << 32 | samples
        return mix(indexed_samples).reshape(self.bands, -1).sum(axis=1).view(np.int64)


class SparseVectors(NamedTuple):
    """Sparse vectors with features in ascending order. ``totals`` includes the weight of features unique to a vector."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        features, weights, totals = column.flatten()
        return cls(
            unpack(features, np.uint64)[0],
            *unpack(weights, np.float32),
            totals.to_numpy()
        )

    def similarities(
        self, row: int, others: Self, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the weighted Jaccard similarity, ``sum(min) / sum(max)``, of ``row`` to the given rows of ``others``."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        features = self.features[row_slice]
        weights = self.weights[row_slice]
        sizes = others.offsets[other_rows + 1] - others.offsets[other_rows]
        other_indices = ranges(others.offsets[other_rows], sizes)
        other_features = others.features[other_indices]
        positions = np.minimum(
            np.searchsorted(features, other_features), len(features) - 1
        )
        minima = np.minimum(weights[positions], others.weights[other_indices]) * (
            features[positions] == other_features
        )
        intersection = np.add.reduceat(minima, offsets_of(sizes)[:-1], dtype=float)
        return intersection / (
            self.totals[row] + others.totals[other_rows] - intersection
        )
