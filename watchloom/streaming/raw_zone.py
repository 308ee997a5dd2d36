"""Ingest broker messages into the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import lookup
from watchloom.functions.times import HOUR_PARTS, calendar_parts
from watchloom.operators.groups import first_row_per_group
from watchloom.session import materialize
from watchloom.settings import StreamSettings
from watchloom.sources import envelopes
from watchloom.sources.store import OutputFolder, key_bucket
from watchloom.streaming.runner import run_stream
from watchloom.streaming.stateful import deduplicate_stream


class RawZoneWriter:
    """Writes ``raw`` (JSON Lines envelopes partitioned by type and hour), ``dead_letters`` and one event per batch."""

    def __init__(self, out: OutputFolder) -> None:
        self.out = out
        self.table = out.table("raw", ["zone", *HOUR_PARTS, "batch_id"], "text")

    def consume(self, messages_df: DataFrame, settings: StreamSettings) -> None:
        """Deduplicate and ingest events from any stream with the ``stream_records`` schema.

        Duplicates may have different timestamps, so they are not looked up in the raw zone. Seen IDs are kept
        indefinitely in a separate table, or in Spark's state store if a retention period is set.
        """
        is_valid = envelopes.has_no_filing_errors()
        dedup_key = F.when(is_valid, F.expr("'event ' || event_id")).otherwise(
            F.expr("'message ' || sequence_no")
        )
        validated_df = envelopes.check_messages(messages_df).select(
            dedup_key.alias("identity"),
            "received_at",
            "timestamp",
            lookup("type", envelopes.ZONES).alias("zone"),
            F.when(is_valid, envelopes.build_raw_json_line()).alias("line"),
            F.when(~is_valid, F.struct(*messages_df.columns, "reasons")).alias(
                "dead_letter"
            ),
        )
        if settings.retention is None:
            run_stream(validated_df, self.out, "ingest", self._land_unseen, settings)
        else:
            deduplicated_df = deduplicate_stream(
                validated_df, "identity", "received_at", settings.retention
            )
            run_stream(deduplicated_df, self.out, "ingest", self._land, settings)

    def read(self) -> DataFrame:
        return envelopes.read_raw_zone(self.out.spark, self.table.path)

    def _land_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_table = self.out.table("state/ingested_ids", ["bucket", "batch_id"])
        dedup_keys = ["identity"]
        incoming_df = materialize(
            first_row_per_group(
                batch_df, dedup_keys, ["received_at", "line"]
            ).withColumn("bucket", key_bucket(*dedup_keys))
        )
        seen_ids_df = seen_ids_table.read_partitions(
            incoming_df, StructType.fromDDL("identity STRING, batch_id BIGINT")
        )
        duplicate_ids_df = seen_ids_df.filter(F.col("batch_id") < batch_id).join(
            incoming_df, dedup_keys, "left_semi"
        )
        ingested_df = self._land(
            incoming_df.join(duplicate_ids_df, dedup_keys, "left_anti"), batch_id
        )
        seen_ids_table.replace_partitions(
            ingested_df.select(*dedup_keys, "bucket", F.lit(batch_id).alias("batch_id"))
        )

    def _land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Write and reread the batch to leave the stateful stream's session, where adaptive query execution is disabled.
        batch_df = self.out.table("state/ingest_batch").replace(batch_df)
        partition_columns = calendar_parts("timestamp", HOUR_PARTS) | {
            "batch_id": F.lit(batch_id)
        }
        valid_df = batch_df.filter("line IS NOT NULL").withColumns(partition_columns)
        self.table.replace_partitions(valid_df.select("line", *self.table.partition_by))
        dead_letters_df = batch_df.filter("line IS NULL").select("dead_letter.*")
        self.out.table(f"dead_letters/batch_id={batch_id}", format="json").replace(
            dead_letters_df
        )
        batch_stats_df = batch_df.agg(
            F.lit(batch_id).alias("batch_id"),
            F.count("line").alias("landed"),
            F.count("dead_letter").alias("dead_letters"),
            F.max("received_at").alias("received_through"),
        )
        self.out.record_events(
            "ingest.completed", batch_stats_df, ["batch_id"], "received_through"
        )
        return batch_df
