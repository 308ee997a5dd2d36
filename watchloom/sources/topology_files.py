"""Reader for dependency maps, stored as JSON objects that map each service to its callees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.session import configure


def read_dependency_map(
    spark: SparkSession, folder: str, json_lines: bool = False
) -> DataFrame:
    """Read ``(service, callees)`` rows from one JSON object per file, or one per line if ``json_lines`` is set.

    A malformed map fails the job, because a silently dropped service would look like a leaf node.
    """
    raw_df = configure(spark).read.text(
        folder, wholetext=not json_lines, recursiveFileLookup=True
    )
    dependency_map = F.from_json(
        "value", "MAP<STRING, ARRAY<STRING>>", {"mode": "FAILFAST"}
    )
    return raw_df.select(F.explode(dependency_map).alias("service", "callees"))
