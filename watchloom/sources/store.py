"""Output tables stored as partitioned Parquet or JSON directories, with idempotent writes."""

import secrets
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import column, union_all
from watchloom.functions.hashing import JSON_OPTIONS, fingerprint
from watchloom.operators.groups import deduplicate_by_range
from watchloom.operators.joins import broadcast_if_small, null_safe_join
from watchloom.session import configure, materialize, scratch_dir
from watchloom.sources.partition_files import (
    NULL_PARTITION_VALUE,
    append_partition_files,
    partition_folder,
    read_partition_files,
)

# Reads that request more partitions than this fall back to a full table scan.
MAX_LISTED_FOLDERS = 2_000

KEY_BUCKETS = 16

# These only affect ``file:`` paths, where Hadoop otherwise writes a checksum file next to every file.
_DISABLE_CHECKSUM_FILES_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_VERIFY_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_JOURNAL_PATH = "_journal/rows"
_JOURNAL_MARKER_PATH = "_journal/open"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern on any Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def key_bucket(*keys: str) -> Column:
    """Return a hash bucket to partition by, so that looking up a few keys reads only a few partitions."""
    return F.pmod(F.hash(*keys), F.lit(KEY_BUCKETS))


@dataclass(frozen=True)
class Table:
    """A single-writer table stored as a directory of ``format`` files.

    By default, a key is looked up only in the partition its row belongs to. Set ``indexed_by`` for keys that can move
    between partitions, e.g. when a ticket's time is corrected. An index then records every partition used by each key.

    With ``distinct_along``, each write drops exact duplicate rows. It names an ID column used to split large
    partitions by range, so that a single shuffle both co-locates duplicates and groups rows into files.
    These tables hold entire streams, so their Parquet files are compressed with Zstandard.

    For a Parquet table with many small partitions, disabling ``checksum_files`` halves the number of files to create
    and list on a mounted disk. Tasks then append files to that disk through Arrow, and reads verify the Parquet page
    checksums instead.

    Spark's partition discovery is single-threaded and quadratic in the number of directories. Reads skip it when
    ``partition_values`` is set, which derives every partition column from the stored columns.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    indexed_by: Sequence[str] = ()
    distinct_along: str | None = None
    checksum_files: bool = True
    partition_values: Mapping[str, Column] | None = None

    def exists(self) -> bool:
        return bool(glob_paths(self.spark, self.path))

    def read(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._read_folders(self.path, schema)

    def read_partitions(
        self, partitions_df: DataFrame, schema: StructType
    ) -> DataFrame:
        """Read whole partitions, including at least those that a row of ``partitions_df`` could belong to.

        Date and integer partitions are pruned before listing, so the cost does not grow with the table's history.
        """
        dtypes = dict(partitions_df.dtypes)

        def partition_glob_expr(col_name: str) -> str:
            is_prunable = dtypes.get(col_name) in ("date", "int", "bigint")
            return (
                f"'{col_name}=' || coalesce(string(`{col_name}`), '{NULL_PARTITION_VALUE}')"
                if is_prunable
                else f"'{col_name}=*'"
            )

        if not self.partition_by or not self.exists():
            return self.read(schema)
        folders_df = partitions_df.selectExpr(
            " || '/' || ".join(map(partition_glob_expr, self.partition_by))
        ).distinct()
        folders = [row[0] for row in folders_df.take(MAX_LISTED_FOLDERS + 1)]
        if self.partition_values:
            folders = [
                folder.removesuffix(f"/{self.partition_by[-1]}=*") for folder in folders
            ]
        if not folders or len(folders) > MAX_LISTED_FOLDERS:
            return self.read(schema) if folders else self._read_folders(None, schema)
        return self._read_folders(f"{self.path}/{{{','.join(folders)}}}", schema)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that produces one file per small partition and splits large partitions across tasks."""
        if self.distinct_along:
            df = deduplicate_by_range(df, [*self.partition_by, self.distinct_along])
        elif self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        options = {
            # With the default attempt ID, this write would also commit completed tasks left by an earlier killed run.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            **(JSON_OPTIONS if self.format == "json" else {}),
            **(
                {"compression": "zstd"}
                if self.format == "parquet" and self.distinct_along
                else {}
            ),
        }
        if (
            not self.checksum_files
            and self.spark._jsc.hadoopConfiguration().get("fs.file.impl") is None
        ):
            options |= _DISABLE_CHECKSUM_FILES_OPTIONS
        return (
            df.write.format(self.format)
            .options(**options)
            .partitionBy(*self.partition_by)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        self.writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        return self.read(df.schema)

    def read_for(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Read whole partitions, including at least those that could contain a key from ``df``."""
        partition_dfs = [df.select(*self.partition_by)]
        if self.indexed_by:
            entries_df = self._index_entries(df)
            index_df = self._index.read_partitions(entries_df, entries_df.schema)
            partition_dfs.append(
                index_df.join(entries_df, list(self.indexed_by), "left_semi").select(
                    *self.partition_by
                )
            )
        return self.read_partitions(union_all(partition_dfs), schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        mode = "overwrite" if self.exists() else "append"
        self.writer(df).mode(mode).option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def replace_within(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Replace all partitions matching ``scope_df`` with ``df``. The scope has a subset of the partition columns."""
        scope_df = materialize(scope_df.distinct())
        existing_df = null_safe_join(
            self.read_partitions(scope_df, df.schema),
            scope_df,
            scope_df.columns,
            "left_semi",
        )
        stale_folders = self._vacated(existing_df, df)
        self.replace_partitions(df)
        self._empty(stale_folders, df.schema)

    def append(self, df: DataFrame) -> None:
        if self._goes_through_arrow():
            append_partition_files(
                df, qualified_path(self.spark, self.path), self.partition_by
            )
        else:
            self.writer(df).mode("append").save(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not in the table yet, so that a retry only completes an interrupted write.

        Key lookups are limited to matching date and integer partitions, but scan every value of a string partition.
        """
        is_first_write = not self.exists()
        df = df if is_first_write and not self.indexed_by else self._noted_in_index(df)
        if not is_first_write:
            # The semi join lets Spark scan the existing keys without shuffling them when ``df`` is small.
            existing_df = self.read_for(df, df.schema).join(df, list(keys), "left_semi")
            if self.distinct_along:
                existing_df = broadcast_if_small(existing_df.select(*keys))
            df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
        self.append(df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``, and delete rows whose keys are in ``withdrawn`` but not in ``df``.

        Partitions are rewritten only if an existing row is updated or deleted. Spark's partition overwrite is not
        atomic, so the new content is written to a journal first, which :meth:`recover` replays after a killed run.
        """
        if not self.partition_by:
            raise ValueError("Only a partitioned table can be upserted")
        if not self.exists():
            self.append_new(df, keys)
            return
        self.recover()
        df, keys = self._noted_in_index(df), list(keys)
        affected_df = (
            df if withdrawn is None else materialize(union_all([df, withdrawn]))
        )
        existing_df = self.read_for(affected_df, df.schema).join(
            affected_df.select(*keys), keys, "left_semi"
        )
        existing_df = materialize(existing_df.select(*df.columns))
        stale_df = materialize(existing_df.subtract(df))
        if stale_df.isEmpty():
            self.append(df.subtract(existing_df))
            return
        partition_rows_df = self.read_partitions(stale_df.union(df), df.schema)
        unaffected_df = partition_rows_df.join(
            affected_df.select(*keys), keys, "left_anti"
        )
        journal_df = Table(self.spark, f"{self.path}/{_JOURNAL_PATH}").replace(
            df.unionByName(unaffected_df)
        )
        self._set_journal_open(True)
        self.recover()
        self._empty(self._vacated(stale_df, journal_df), df.schema)

    def recover(self) -> None:
        """Replay the journal to complete a pending :meth:`upsert`, if there is one."""
        file_system, marker_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/{_JOURNAL_MARKER_PATH}"
        )
        if (
            file_system.exists(marker_path)
            and file_system.getFileStatus(marker_path).getLen()
        ):
            self.replace_partitions(
                self.spark.read.parquet(f"{self.path}/{_JOURNAL_PATH}")
            )
            self._set_journal_open(False)

    def _goes_through_arrow(self) -> bool:
        if (
            self.checksum_files
            or self.distinct_along
            or self.format != "parquet"
            or not self.partition_by
        ):
            return False
        # Arrow encodes directory names as UTF-8, so a JVM using another encoding would miss non-ASCII ones.
        jvm_uses_utf8 = (
            self.spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )
        return jvm_uses_utf8 and qualified_path(self.spark, self.path).startswith(
            "file:"
        )

    @property
    def _index(self) -> "Table":
        return Table(self.spark, f"{self.path}/_index", ["key_bucket"])

    def _index_entries(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.indexed_by,
            *self.partition_by,
            key_bucket(*self.indexed_by).alias("key_bucket"),
        )

    def _noted_in_index(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and add its keys to the index, if the table has one.

        The index is written before the data, so it may list extra partitions but never misses one.
        """
        df = materialize(df)
        if self.indexed_by:
            self._index.append_new(
                self._index_entries(df), [*self.indexed_by, *self.partition_by]
            )
        return df

    def _vacated(self, before_df: DataFrame, after_df: DataFrame) -> list[str]:
        """Return the directories of partitions that have rows in ``before_df`` but none in ``after_df``."""
        old_partitions_df, new_partitions_df = (
            df.select(*self.partition_by).distinct() for df in (before_df, after_df)
        )
        removed_df = null_safe_join(
            old_partitions_df, new_partitions_df, self.partition_by, "left_anti"
        )
        partitions = removed_df.select(
            *(F.col(col_name).cast("string") for col_name in self.partition_by)
        ).collect()
        return [
            "/".join(map(partition_folder, self.partition_by, values))
            for values in partitions
        ]

    def _empty(self, folders: Sequence[str], schema: StructType) -> None:
        """Truncate the given partitions one by one, because a dynamic overwrite skips partitions with no new rows."""
        empty_df = self._read_folders(None, schema).drop(*self.partition_by)
        for folder in folders:
            empty_df.write.save(f"{self.path}/{folder}", self.format, "overwrite")

    def _set_journal_open(self, is_open: bool) -> None:
        file_system, marker_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/{_JOURNAL_MARKER_PATH}"
        )
        with closing(file_system.create(marker_path, True)) as stream:
            stream.writeBytes("open" if is_open else "")

    def _read_folders(self, pattern: str | None, schema: StructType) -> DataFrame:
        folders = glob_paths(self.spark, pattern) if pattern else []
        if not folders:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        options = {} if self.checksum_files else _VERIFY_PAGE_CHECKSUM_OPTIONS
        if not self.partition_values:
            df = self.spark.read.load(
                folders, self.format, schema, basePath=self.path, **options
            )
            return df.select(*schema.names)
        data_schema = StructType(
            [field for field in schema if field.name not in self.partition_by]
        )
        if self._goes_through_arrow():
            root = qualified_path(self.spark, self.path)
            df = read_partition_files(
                self.spark,
                root,
                [folder[len(root) + 1 :] for folder in folders],
                data_schema,
            )
        else:
            df = self.spark.read.load(
                folders, self.format, data_schema, recursiveFileLookup=True, **options
            )
        return df.withColumns(dict(self.partition_values)).select(*schema.names)


class OutputFolder:
    """The root directory for a job's output tables. Defaults to a new directory in the shared scratch location."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.root = root or scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
        indexed_by: Sequence[str] = (),
        distinct_along: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            self.path(name),
            partition_by,
            format,
            indexed_by,
            distinct_along,
        )

    def one_row(self, **values: Any) -> DataFrame:
        """Create a single-row DataFrame of literals, for events and manifests."""
        columns = (F.lit(value).alias(name) for name, value in values.items())
        return self.spark.range(1, numPartitions=1).select(*columns)

    def record_events(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        event_time: Column | str,
        time_may_change: bool = False,
    ) -> None:
        """Write each row once as a JSON event under ``events/<name>``, for downstream stages."""
        events_df = df.select(
            F.lit(name).alias("event"),
            fingerprint(F.lit(name), *keys).alias("event_key"),
            column(event_time).alias("at"),
            F.struct(*df.columns).alias("detail"),
            F.to_date(event_time).alias("date"),
        )
        dedup_keys = ["event_key"]
        self.table(
            f"events/{name}", ["date"], "json", dedup_keys if time_may_change else ()
        ).append_new(events_df, dedup_keys)
