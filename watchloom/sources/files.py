"""List, read and write plain files from tasks, for directories that Spark's built-in data sources would misread.

Spark skips empty files and names that begin with an underscore, strips byte-order marks, and infers a codec from the
file extension. A landing directory can hold arbitrary uploads, and every file must be read byte for byte.
"""

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchloom.functions.columns import union_all
from watchloom.session import materialize, shuffle_partitions

# After finding this many entries, a listing task defers its unvisited directories to the next round.
ENTRIES_PER_TASK = 20_000

_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_PARALLEL_READS = 8


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_file_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so readers never see a partial file."""
    parent = path.rsplit("/", 1)[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def list_files(
    spark: SparkSession, folder: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return the relative ``path`` and ``size`` of each file under ``folder``. Large trees are listed in parallel.

    Skips dot-prefixed names (in-progress uploads and checksums), as well as ``_SUCCESS`` and ``_temporary``.
    """
    return list_files_in_subfolders(
        spark.range(1, numPartitions=1).select(F.lit("").alias("path")),
        folder,
        entries_per_task,
    )


def list_files_in_subfolders(
    subfolders_df: DataFrame, folder: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Like :func:`list_files`, but limited to each ``path`` in ``subfolders_df``, relative to ``folder``."""

    def walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        pending_dirs = [path for batch in batches for path in batch["path"].to_pylist()]
        file_entries = []
        limit = len(pending_dirs) + entries_per_task
        while pending_dirs:
            selector = fs.FileSelector(
                f"{root}/{pending_dirs.pop()}".rstrip("/"), allow_not_found=True
            )
            for entry in filesystem.get_file_info(selector):
                if entry.base_name.startswith(".") or entry.base_name in (
                    "_SUCCESS",
                    "_temporary",
                ):
                    continue
                path = entry.path[len(root) + 1 :]
                if entry.is_file:
                    file_entries.append({"path": path, "size": entry.size})
                else:
                    pending_dirs.append(path)
            if len(file_entries) + len(pending_dirs) >= limit:
                break
        yield pa.RecordBatch.from_pylist(
            file_entries + [{"path": path} for path in pending_dirs], _LISTING_SCHEMA
        )

    listing_dfs, pending_df = [], subfolders_df
    while True:
        listing_dfs.append(
            materialize(
                pending_df.mapInArrow(
                    walk_directories, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        if (pending_df := listing_dfs[-1].filter("size IS NULL")).isEmpty():
            return union_all(listing_dfs).filter("size IS NOT NULL")
        pending_df = pending_df.repartition(
            shuffle_partitions(subfolders_df.sparkSession), "path"
        )


def read_whole_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Return ``(path, body)`` for files listed by :func:`list_files`. Each task reads several files concurrently."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_file(f"{root}/{path}") as stream:
                return stream.read()

        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            for batch in batches:
                chunk_ids = np.cumsum(batch["size"].to_numpy()) // _BATCH_BYTES
                for paths in (
                    batch["path"].filter(chunk_ids == chunk_id)
                    for chunk_id in np.unique(chunk_ids)
                ):
                    yield pa.record_batch(
                        {
                            "path": paths,
                            "body": list(pool.map(read_bytes, paths.to_pylist())),
                        }
                    )

    repartitioned_df = files_df.repartition(
        shuffle_partitions(files_df.sparkSession), "path"
    )
    return repartitioned_df.mapInArrow(read_files, "path STRING, body BINARY")


def _find_next_line_start(stream: pa.NativeFile, position: int, limit: int) -> int:
    """Return the first offset at or after ``position`` that follows a line feed, or ``limit`` if none precedes it."""
    for offset in range(position - 1, limit - 1, _READ_BYTES):
        if (
            newline_index := stream.read_at(
                min(_READ_BYTES, limit - 1 - offset), offset
            ).find(b"\n")
        ) >= 0:
            return offset + newline_index + 1
    return limit


def read_lines(files_df: DataFrame, folder: str, split_bytes: int) -> DataFrame:
    """Read files in parallel splits and return ``(path, position, line)`` for each LF-delimited line.

    ``position`` is the line's starting byte offset and determines its split. A trailing line feed yields an empty line.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for path, size, start in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            end = min(start + split_bytes, size + 1)
            with filesystem.open_input_file(f"{root}/{path}") as stream:
                if (
                    offset := start and _find_next_line_start(stream, start, end)
                ) == end:
                    continue
                lines = stream.read_at(
                    _find_next_line_start(stream, end, size + 1) - 1 - offset, offset
                ).split(b"\n")
            positions = offset + np.cumsum([0, *(len(line) + 1 for line in lines[:-1])])
            yield pa.record_batch(
                {
                    "path": pa.repeat(path, len(lines)),
                    "position": positions,
                    "line": lines,
                }
            )

    splits_df = files_df.selectExpr(
        "path", "size", f"explode(sequence(0L, size, {split_bytes}L)) AS start"
    )
    repartitioned_df = splits_df.repartition(
        shuffle_partitions(files_df.sparkSession), "path", "start"
    )
    return repartitioned_df.mapInArrow(
        read_splits, "path STRING, position BIGINT, line BINARY"
    )
