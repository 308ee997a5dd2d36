"""Data lake catalog: table metadata for each zone and table registration for Spark SQL."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.session import materialize
from watchloom.sources.store import OutputFolder, Table, glob_paths


def write_catalog_entry(
    out: OutputFolder, name: str, table: Table, schema: StructType
) -> None:
    """Write a table's location, layout and schema as JSON under ``catalog/tables``, for tools outside Spark."""
    layout = {"format": table.format, "partition_by": list(table.partition_by)}
    entry_df = out.one_row(
        name=name, location=table.path, **layout, schema=schema.toDDL()
    )
    out.table(f"catalog/tables/{name}", format="json").replace(entry_df)


def write_transformed(
    out: OutputFolder, name: str, df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Write unified rows partitioned by UTC date and service, and return the stored table.

    With ``keys``, append only rows that do not already exist. Otherwise, overwrite the date partitions in ``df``.
    """
    # Keep ``service_id`` in the data files too, because a partition path cannot distinguish an empty string from null.
    partition_exprs = {
        "date": F.to_date("timestamp"),
        "service": F.nullif("service_id", F.lit("")),
    }
    table = Table(
        out.spark,
        out.path(f"transformed/{name}"),
        list(partition_exprs),
        checksum_files=False,
        partition_values=partition_exprs,
    )
    partitioned_df = df.withColumns(partition_exprs)
    if keys or not table.exists():
        table.append_new(partitioned_df, keys)
    else:
        partitioned_df = materialize(partitioned_df)
        table.replace_within(partitioned_df, partitioned_df.select("date"))
    write_catalog_entry(out, name, table, partitioned_df.schema)
    return table.read(partitioned_df.schema).select(*df.columns)


class LakeDatabase:
    """A database of external tables over the zones of one output folder. Dropping it removes no data."""

    def __init__(self, out: OutputFolder, database: str | None = None) -> None:
        self.spark = out.spark
        self.database = (
            database or f"lake_{hashlib.sha256(out.root.encode()).hexdigest()[:12]}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{place}}",
            place=out.path("catalog/database"),
        )

    def register(self, name: str, table: Table, fallback_schema: StructType) -> str:
        """Register a zone as a table, or add its new partitions and their new columns, and return its qualified name.

        The schema and partitions are inferred from the files; ``fallback_schema`` is used if the zone is empty.
        """
        qualified_name = f"{self.database}.{name}"
        catalog = self.spark.catalog
        if not catalog.tableExists(qualified_name):
            if glob_paths(self.spark, f"{table.path}/*=*"):
                catalog.createTable(
                    qualified_name, table.path, table.format, mergeSchema="true"
                )
            else:
                self.spark.sql(
                    f"CREATE TABLE {qualified_name} ({fallback_schema.toDDL()}) USING {table.format}"
                    f" PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {{place}}",
                    place=table.path,
                )
        else:
            self._add_new_columns(qualified_name, table)
        catalog.recoverPartitions(qualified_name)
        return qualified_name

    def _add_new_columns(self, qualified_name: str, table: Table) -> None:
        registered_partitions = {
            row[0].split("/")[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        partition_paths = glob_paths(self.spark, f"{table.path}/*=*")
        if new_paths := [
            path
            for path in partition_paths
            if path.rsplit("/", 1)[1] not in registered_partitions
        ]:
            new_partitions_df = self.spark.read.load(
                new_paths, table.format, mergeSchema=True, basePath=table.path
            )
            if new_columns_ddl := new_partitions_df.drop(
                *self.spark.table(qualified_name).columns
            ).schema.toDDL():
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} ADD COLUMNS ({new_columns_ddl})"
                )
