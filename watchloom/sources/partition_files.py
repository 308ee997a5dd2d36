"""Append to and read Parquet tables with a large number of small partitions on a mounted disk.

Without Hadoop's native library, Spark's writer spawns a ``chmod`` process for every directory and file on such a disk,
and then commits the partitions sequentially. Here Spark groups the rows as usual, but tasks write and commit the files
through Arrow, using the same layout. Tasks also list and read the files, because Spark's reader collects every file
status on the driver and takes far longer to open a small file than to decode it.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchloom.operators.groups import iter_sorted_groups
from watchloom.session import materialize, shuffle_partitions
from watchloom.sources.files import (
    list_files_in_subfolders,
    resolve_filesystem,
    write_file_atomically,
)

# Spark's directory name for a null or empty partition value, and the characters it escapes in other values.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Paths that Spark does not treat as data files.
_NON_DATA_PATH_PATTERN = r"(^|/)_[^/=]*(/|$)|\._COPYING_$"

# Spark coalesces small shuffle partitions, but splitting a large one produces several files for every table partition
# in it. Writes therefore start with at least this many shuffle partitions.
_MIN_SHUFFLE_PARTITIONS = 1024

_BATCHES_PER_ROW_GROUP = 16
_BATCH_ROWS = 10_000
_BATCH_BYTES = 1 << 20

# Target bytes per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


def partition_folder(part: str, value: str | None) -> str:
    """Return Spark's directory name for one value of the partition column ``part``."""
    return f"{part}={_ESCAPE_CHARS_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or NULL_PARTITION_VALUE)}"


def _write_file(
    filesystem: fs.FileSystem, path: str, batches: Iterator[pa.RecordBatch]
) -> None:
    with ExitStack() as stack:
        stream, writer = (
            stack.enter_context(
                filesystem.open_output_stream(path, None, buffer_size=1 << 16)
            ),
            None,
        )
        for row_group in map(
            pa.Table.from_batches, batched(batches, _BATCHES_PER_ROW_GROUP)
        ):
            if writer is None:
                string_cols = [
                    field.name
                    for field in row_group.schema
                    if field.type in (pa.string(), pa.large_string())
                ]
                options = {
                    "use_dictionary": string_cols,
                    "write_page_checksum": True,
                    "store_schema": False,
                }
                writer = stack.enter_context(
                    pq.ParquetWriter(
                        stream, row_group.schema, compression="snappy", **options
                    )
                )
            writer.write_table(row_group)


def append_partition_files(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Append ``df`` under ``folder``, writing one file per small partition and splitting large ones across tasks.

    Files are staged under hidden names. Once all tasks finish, only one attempt per task is committed, so failed,
    retried or speculative tasks do not produce duplicate rows.
    """
    partition_cols = list(partition_by)
    data_cols = [name for name in df.columns if name not in partition_by]

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), attempt_id, output_paths = (
            resolve_filesystem(folder),
            uuid.uuid4().hex,
            [],
        )
        for partition_values, group in iter_sorted_groups(batches, partition_cols):
            partition_path = "/".join(
                map(partition_folder, partition_cols, partition_values)
            )
            filename = f"part-{len(output_paths):05}-{attempt_id}.snappy.parquet"
            filesystem.create_dir(f"{root}/{partition_path}")
            _write_file(
                filesystem,
                f"{root}/{partition_path}/.{filename}",
                (batch.select(data_cols) for batch in group),
            )
            output_paths.append(f"{partition_path}/{filename}")
        yield pa.record_batch({"path": pa.array(output_paths, pa.string())})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for path in (
            f"{root}/{path}" for batch in batches for path in batch["path"].to_pylist()
        ):
            if not filesystem.get_file_info(path).is_file:
                filesystem.move("/.".join(path.rsplit("/", 1)), path)
        return iter(())

    string_casts = {
        name: F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))
        for name in partition_cols
    }
    num_partitions = max(_MIN_SHUFFLE_PARTITIONS, shuffle_partitions(df.sparkSession))
    grouped_df = (
        df.hint("rebalance", num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumns(string_casts)
    )
    materialize(grouped_df.mapInArrow(stage_files, "path STRING")).mapInArrow(
        commit_files, "nothing INT"
    ).collect()
    filesystem, root = resolve_filesystem(folder)
    write_file_atomically(filesystem, f"{root}/_SUCCESS", b"")
    df.sparkSession.catalog.refreshByPath(folder)


def _read_file(
    filesystem: fs.FileSystem, path: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    with filesystem.open_input_file(path) as stream:
        parquet_file = pq.ParquetFile(
            stream, coerce_int96_timestamp_unit="us", page_checksum_verification=True
        )
        for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
            file_columns = dict(zip(batch.schema.names, batch.columns))
            columns = [
                file_columns[name] if name in file_columns else pa.nulls(batch.num_rows)
                for name in schema.names
            ]
            yield pa.record_batch(columns, schema=schema)


def read_partition_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the files currently under ``subfolders`` of ``folder``, whether written by Arrow or Spark.

    Partition values are not parsed from directory names. Columns of ``schema`` that are missing from a file are null.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), buffer, buffered_bytes = resolve_filesystem(folder), [], 0
        for path in (
            f"{root}/{path}" for batch in batches for path in batch["path"].to_pylist()
        ):
            for data_batch in _read_file(filesystem, path, arrow_schema):
                buffer.append(data_batch)
                buffered_bytes += data_batch.get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES:
                    yield from pa.Table.from_batches(
                        buffer
                    ).combine_chunks().to_batches()
                    buffer, buffered_bytes = [], 0
        yield from pa.Table.from_batches(
            buffer, arrow_schema
        ).combine_chunks().to_batches()

    # Use an RDD, which has no size estimate. Spark would otherwise size the result from its paths and broadcast it.
    subfolders_df = spark.sparkContext.parallelize(
        [(path,) for path in subfolders], 1
    ).toDF("path STRING")
    files_df = list_files_in_subfolders(subfolders_df, folder).filter(
        ~F.col("path").rlike(_NON_DATA_PATH_PATTERN)
    )
    num_files, cost_bytes = files_df.agg(
        F.count("*"), F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    num_tasks = (
        min(
            num_files,
            max(spark.sparkContext.defaultParallelism, cost_bytes // _TASK_BYTES),
        )
        if num_files
        else 1
    )
    return materialize(files_df.repartition(num_tasks, "path")).mapInArrow(
        read_files, schema.toNullable()
    )
