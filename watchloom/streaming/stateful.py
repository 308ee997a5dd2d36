"""Stateful streaming operators backed by Spark's state store. Watermarks evict state after a retention period."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.times import to_interval_string, shift_timestamp
from watchloom.operators.temporal import TimeBand


def deduplicate_stream(
    stream_df: DataFrame, key: str, ts_col: str, retention: timedelta
) -> DataFrame:
    """Keep the first row for each ``key``. A key's state expires ``retention`` after its event time in ``ts_col``."""
    return stream_df.withWatermark(
        ts_col, to_interval_string(retention)
    ).dropDuplicatesWithinWatermark([key])


def interval_join_streams(
    tickets_df: DataFrame,
    logs_df: DataFrame,
    band: TimeBand,
    retention: timedelta,
    num_salts: int,
) -> DataFrame:
    """Join each ticket to its service's deduplicated log lines within ``band``, regardless of arrival order.

    To reduce skew, the log lines for each service and time bucket are salted across ``num_salts`` join keys.
    """
    join_key_columns = {
        "_bucket": band.bucket_of("ts"),
        "_salt": F.pmod(F.hash("log_id"), F.lit(num_salts)),
    }
    logs_df = deduplicate_stream(logs_df, "log_id", "ts", retention).withColumns(
        join_key_columns
    )
    exploded_tickets_df = band.spread(
        tickets_df.withWatermark(band.at, to_interval_string(retention))
    )
    exploded_tickets_df = exploded_tickets_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    key_conditions = [
        exploded_tickets_df[key] == logs_df[key]
        for key in ("service", "_bucket", "_salt")
    ]
    range_condition = F.col("ts").between(
        shift_timestamp(band.at, -band.before), shift_timestamp(band.at, band.after)
    )
    return exploded_tickets_df.join(logs_df, [*key_conditions, range_condition])
