"""Archive expired daily partitions of a live table into compressed monthly partitions.

Each run writes a manifest of the live files to archive, then archives their rows. The archive commit is the atomic
cutover: after it, those rows are read from the archive instead of the live table. A run that stops before committing
moves no rows and is overwritten by the next run.

Files are identified by path, size and modification time, so new rows under a reused file name are never mistaken for
archived rows. The library never deletes live files. Cleanup is left to the table owner, who can use
:meth:`TieredTable.retired_paths` to list the files that are safe to delete.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.sources.store import OutputFolder, Table, glob_paths

ROWS_PER_ARCHIVE_FILE = 20_000_000


def _file_identity() -> Column:
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    return F.concat_ws(
        " ",
        relative_path,
        "_metadata.file_size",
        F.unix_micros("_metadata.file_modification_time"),
    )


@dataclass(frozen=True)
class TieredTable:
    """A table partitioned by ``day`` in ``live_dir``, with its archive in ``out``. ``schema`` must include ``day``."""

    live_dir: str
    schema: StructType
    out: OutputFolder

    def live(self) -> DataFrame:
        return self._rows_of(self._live_files()).drop("file")

    def archived(self) -> DataFrame:
        archived_rows = self.out.table("archive/rows").read(
            StructType([*self.schema]).add("run", "integer")
        )
        return archived_rows.filter(F.col("run").isin(self._runs())).drop("run")

    def retired_files(self) -> DataFrame:
        """Return ``(run, file, day, rows)`` for each live file whose rows have been archived."""
        manifest = self.out.table("archive/files").read(
            StructType.fromDDL("run INT, file STRING, day DATE, rows BIGINT")
        )
        return manifest.filter(F.col("run").isin(self._runs()))

    def retired_paths(self) -> DataFrame:
        """Return the ``path`` of each archived file that still exists unmodified in the live directory."""
        return (
            self._files().join(self.retired_files(), "file", "left_semi").select("path")
        )

    def archive(self, keep_days: int) -> None:
        """Archive partitions more than ``keep_days`` days older than the latest live partition."""
        run = max(self._runs(), default=0) + 1
        files = self._live_files()
        latest_day = files.agg(F.max("day")).scalar()
        expired_rows = self._rows_of(
            files.filter(F.datediff(latest_day, "day") > keep_days)
        )
        manifest = expired_rows.groupBy("file", "day").agg(F.count("*").alias("rows"))
        if not self.out.table(f"archive/files/run={run}").replace(manifest).isEmpty():
            target = self.out.table(f"archive/rows/run={run}", ["month"])
            writer = target.writer(
                expired_rows.drop("file").withColumn(
                    "month", F.date_format("day", "yyyy-MM")
                )
            )
            writer = writer.options(
                compression="zstd", maxRecordsPerFile=ROWS_PER_ARCHIVE_FILE
            )
            writer.save(target.path, mode="overwrite", partitionOverwriteMode="static")
        run_stats = (
            self.retired_files()
            .groupBy("run")
            .agg(F.sum("rows").alias("rows"), F.max("day").alias("last_day"))
        )
        self.out.record_events(
            "storage.cold.archived", run_stats, ["run"], F.to_timestamp("last_day")
        )

    def _runs(self) -> list[int]:
        """Return the IDs of committed archive runs."""
        markers = glob_paths(
            self.out.spark, self.out.path("archive/rows/run=*/_SUCCESS")
        )
        return [int(re.search(r"run=(\d+)/_SUCCESS$", marker)[1]) for marker in markers]

    def _files(self) -> DataFrame:
        """Return ``(path, day, file)`` for each file in the live directory, without reading file contents."""
        spark = self.out.spark
        if not glob_paths(spark, f"{self.live_dir}/day=*/[^_.]*"):
            return spark.createDataFrame([], "path STRING, day DATE, file STRING")
        file_listing = spark.read.load(self.live_dir, "binaryFile")
        return file_listing.select(
            "path", F.col("day").cast("date"), _file_identity().alias("file")
        )

    def _live_files(self) -> DataFrame:
        return self._files().join(self.retired_files(), "file", "left_anti")

    def _rows_of(self, files: DataFrame) -> DataFrame:
        """Read the rows in ``files``, tagged with their source ``file``. Partitions without those files are pruned."""
        rows = Table(self.out.spark, self.live_dir, ["day"]).read_partitions(
            files, self.schema
        )
        file_id = _file_identity() if rows.inputFiles() else F.lit("")
        return rows.withColumn("file", file_id).join(
            files.select("file"), "file", "left_semi"
        )
