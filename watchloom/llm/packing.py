"""Pack tokenized documents into fixed-length sequences using online, bounded-space best-fit bin packing.

Each partition keeps a limited number of windows (bins) open. A piece goes into the best-fitting open window; if none
fits, the fullest is emitted to make room. Only windows still open at the end of a partition are shuffled and merged.
"""

import itertools
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchloom.llm.corpus import store, iter_text_chunks, prepare_text_rows
from watchloom.llm.tokenizer import ID_BYTES, TEXT_BYTES_PER_CALL, broadcast_tokenizer

# Number of partitions whose remaining open windows are merged by a single task.
PARTITIONS_PER_MERGE = 64

_WINDOWS_PER_BATCH = 256
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "merge_group": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, begin: int, end: int) -> Self:
        return self._replace(
            start=self.start + begin, ids=self.ids[begin * ID_BYTES : end * ID_BYTES]
        )


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


@dataclass
class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open windows. ``open`` is sorted by ascending free space."""

    capacity: int
    max_open: int
    max_padding: int
    open: list[Window] = field(default_factory=list)

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces of at most ``capacity`` tokens, yielding each window as it closes."""
        get_free_space = attrgetter("free")
        for piece in pieces:
            if len(self.open) == self.max_open and self.open[-1].free < piece.length:
                fullest = self.open.pop(0)
                if (free_space := fullest.free) > self.max_padding:
                    fullest.add(piece.part(0, free_space))
                    piece = piece.part(free_space, piece.length)
                yield fullest
            best_fit_index = bisect_left(self.open, piece.length, key=get_free_space)
            window = (
                self.open.pop(best_fit_index)
                if best_fit_index < len(self.open)
                else Window(self.capacity)
            )
            window.add(piece)
            if window.free:
                insort(self.open, window, key=get_free_space)
            else:
                yield window


def repack_underfilled_windows(
    pieces: list[Piece], capacity: int, max_padding: int
) -> Iterator[Window]:
    """Repack pieces using best-fit decreasing, then compact windows whose free space still exceeds ``max_padding``."""
    packer = BestFitPacker(capacity, len(pieces), max_padding)
    compactor = BestFitPacker(capacity, 1, max_padding)
    yield from packer.place(
        sorted(
            pieces, key=lambda piece: (-piece.length, piece.doc_id or 0, piece.start)
        )
    )
    yield from (window for window in packer.open if window.free <= max_padding)
    yield from compactor.place(
        piece
        for window in packer.open
        if window.free > max_padding
        for piece in window.pieces
    )
    yield from compactor.open


def _as_batches(
    windows: Iterable[Window], namespace: int, merge_group: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per piece. Sequence ids are assigned within a task-unique ``namespace``."""
    for batch in itertools.batched(
        enumerate(windows, namespace << 32), _WINDOWS_PER_BATCH
    ):
        rows = [
            (*piece, piece.length, sequence_id, end - piece.length, merge_group)
            for sequence_id, window in batch
            for piece, end in zip(
                window.pieces,
                itertools.accumulate(piece.length for piece in window.pieces),
            )
        ]
        yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize and pack documents. Return ``(doc_id, doc_tokens, start, ids, length, sequence_id, offset)`` per piece.

    ``eos_id`` is appended to each document, so a null or empty text yields only that token. Every row is packed,
    including duplicates and rows with a null id. ``ids`` are little-endian unsigned 32-bit integers.

    A document is split at multiples of ``capacity``, and otherwise only to fill a sequence that would need more than
    ``max_padding`` padding tokens. Only the last sequence of each merge group can exceed that limit. Sequence ids are
    unique but not consecutive, and the result depends on the input's partitioning and row order.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = array("I", [eos_id]).tobytes()

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in iter_text_chunks(batches, TEXT_BYTES_PER_CALL):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(),
                get_tokenizer().encode(chunk["text"]).to_pylist(),
            ):
                full_doc = Piece(doc_id, len(ids) // ID_BYTES + 1, 0, ids + eos_bytes)
                yield from (
                    full_doc.part(begin, begin + capacity)
                    for begin in range(0, full_doc.length, capacity)
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(capacity, open_windows, max_padding)
        yield from _as_batches(packer.place(iter_pieces(batches)), 2 * partition_id)
        yield from _as_batches(
            packer.open, 2 * partition_id, partition_id // PARTITIONS_PER_MERGE
        )

    def merge_open_windows(group: pa.Table) -> pa.Table:
        pieces = [Piece(**row) for row in group.select(Piece._fields).to_pylist()]
        namespace = 2 * group["merge_group"][0].as_py() + 1
        return pa.Table.from_batches(
            _as_batches(
                repack_underfilled_windows(pieces, capacity, max_padding), namespace
            ),
            _SCHEMA,
        )

    schema = from_arrow_schema(_SCHEMA)
    # A recomputed task may see its rows in a different order, so both branches must read the same materialized result.
    packed = store(
        prepare_text_rows(docs, [F.col("doc_id").cast("long")]).mapInArrow(
            pack_partition, schema
        )
    )
    merged = (
        packed.filter("merge_group IS NOT NULL")
        .groupBy("merge_group")
        .applyInArrow(merge_open_windows, schema)
    )
    return packed.filter("merge_group IS NULL").union(merged).drop("merge_group")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return ``(sequence_id, ids, offsets)``: each sequence padded to ``capacity`` tokens, with piece start offsets."""
    sorted_pieces = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        F.lit(capacity * ID_BYTES),
        F.lit(array("I", [pad_id]).tobytes()),
    )
    return sorted_pieces.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
