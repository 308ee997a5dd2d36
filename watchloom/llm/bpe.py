"""Byte-level BPE tokenisation using a ``.tiktoken`` rank file and a two-tier lookup.

Pre-tokens that exactly match a vocabulary entry are resolved with a minimal perfect hash. The rest fall back to
heap-based byte-pair merging, which is O(n log n) in the pre-token length. No shuffle is required.
"""

import base64
from array import array
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.llm.arrays import offsets_of, pack, unpack
from watchloom.llm.corpus import (
    MemoCache,
    map_texts,
    broadcast_lazy_singleton,
    prepare_text_rows,
)
from watchloom.llm.perfect_hash import PerfectHash

# Pre-tokenisation pattern for GPT-2 family vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def merge_bytes(ranks: dict[bytes, int], piece: bytes) -> bytes:
    """Encode ``piece`` as packed token ids, merging the lowest-ranked pair first in a linked list of its bytes."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle == size or next_pos[middle] != end:
            continue
        # Point the removed node at the end of the list to mark its remaining heap entries as stale.
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = array("i"), 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids.tobytes()


class Codec:
    """Encodes Arrow text columns as lists of token ids and decodes them back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = GPT2_PATTERN) -> None:
        self._split = regex.compile(pattern).findall
        self._whole = PerfectHash(pa.array(ranks.keys(), pa.binary()))
        self._ranks = np.fromiter(ranks.values(), np.int32)
        self._merged = MemoCache(partial(merge_bytes, ranks))
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces_by_text = [self._split(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(pieces_by_text)), pa.binary()
        ).dictionary_encode()
        ids, piece_offsets = unpack(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), np.int32
        )
        return pa.ListArray.from_arrays(
            piece_offsets[offsets_of([len(matches) for matches in pieces_by_text])], ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, returning null if the list is null or has an out-of-vocabulary id."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._tokens.take(pc.if_else(in_range, ids.values, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        vocab_indices = self._whole.find(pieces)
        needs_merge = pa.array(vocab_indices < 0)
        merged_ids = [
            self._merged[piece]
            for piece in pieces.filter(needs_merge).to_numpy(zero_copy_only=False)
        ]
        lookup_ids = pack(self._ranks[vocab_indices], np.arange(len(vocab_indices) + 1))
        return pc.replace_with_mask(
            lookup_ids, needs_merge, pa.array(merged_ids, pa.binary())
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no rank"
        )
    return ranks


def _broadcast_codec(
    spark: SparkSession, ranks_path: str, pattern: str = GPT2_PATTERN
) -> Callable[[], Codec]:
    return broadcast_lazy_singleton(spark, Codec, read_ranks(ranks_path), pattern)


def encode(
    docs_df: DataFrame, ranks_path: str, pattern: str = GPT2_PATTERN
) -> DataFrame:
    """Tokenise each row and return ``(doc_id, ids)``, including duplicate rows and rows with a null ``doc_id``.

    Each match of ``pattern`` is encoded independently, and ties are broken by merging the leftmost pair first. Special
    tokens are not supported. Null or empty text produces an empty id list.
    """
    get_codec = _broadcast_codec(docs_df.sparkSession, ranks_path, pattern)
    return map_texts(
        prepare_text_rows(docs_df, ["doc_id"]),
        lambda texts: [get_codec().encode(texts)],
        "ids ARRAY<INT>",
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` to bytes and return ``(doc_id, decoded)``. Null lists and lists with unknown ids yield null."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded_df.select("doc_id", decode_udf("ids").alias("decoded"))


def round_trip(
    docs_df: DataFrame, ranks_path: str, pattern: str = GPT2_PATTERN
) -> DataFrame:
    """Return ``(doc_id, ids, decoded)``. Equivalent to :func:`encode` then :func:`decode`, in one Python worker."""
    get_codec = _broadcast_codec(docs_df.sparkSession, ranks_path, pattern)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return map_texts(
        prepare_text_rows(docs_df, ["doc_id"]),
        encode_and_decode,
        "ids ARRAY<INT>, decoded BINARY",
    )
