"""Count fingerprints, such as shingle hashes, across a corpus without shuffling one row per fingerprint.

Documents are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its fingerprints and sends them
in packed blocks to range-partitioned buckets. Each bucket sums the counts and returns the totals to every shard in
request order. A hot fingerprint therefore costs its bucket one entry per shard rather than one per document.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from watchloom.llm.arrays import pack, run_starts, unpack
from watchloom.llm.corpus import row_key_columns, text_or_empty

SHARD_BYTES = 4 << 20

_REQUEST_SCHEMA = "shard INT, bucket INT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = "shard INT, bucket INT, is_repeated BINARY, totals BINARY"


def compute_num_partitions(
    df: DataFrame, total_bytes: int, partition_bytes: int
) -> int:
    """Return a partition count that keeps partitions at or below roughly ``partition_bytes`` and uses every core."""
    return max(
        math.ceil(total_bytes / partition_bytes),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class Shards:
    """Documents partitioned into ``count`` tables of ``(doc_id, text_hash, text)``, with ``text`` as binary."""

    docs: DataFrame
    n_docs: int
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        n_docs, n_bytes = docs.agg(
            F.count("*"), F.sum(F.octet_length(text_or_empty()))
        ).first()
        return cls(
            docs, n_docs, compute_num_partitions(docs, n_bytes or 0, SHARD_BYTES)
        )

    def map_with_totals(
        self,
        count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        map_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn(shard, totals)`` to every shard.

        ``count_fn(shard)`` must return the shard's distinct 64-bit fingerprints in ascending order, and their counts.
        ``totals`` holds those counts summed over all shards, in the same order.
        """
        n_buckets = self.count

        def build_requests(shard: pa.Table) -> pa.Table:
            keys, counts = count_fn(shard)
            bucket_ids = ((keys >> 32) * n_buckets >> 32).astype(np.int32)
            starts = np.flatnonzero(run_starts(bucket_ids))
            offsets = np.append(starts, len(keys))
            blocks = {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "bucket": bucket_ids[starts],
                # The bucket ID stands in for the high bits of a key, so only the low six bytes are shuffled.
                "keys": pack(keys.view("<u2").reshape(-1, 4)[:, :3], 3 * offsets),
                "counts": pack(counts.astype(np.uint32), offsets),
            }
            return pa.table(blocks)

        def apply_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            is_repeated = unpack(responses["is_repeated"], np.bool_)[0]
            totals = np.ones(len(is_repeated), np.int64)
            totals[is_repeated] = unpack(responses["totals"], np.int64)[0]
            return map_fn(shard, totals)

        requests = self._grouped().applyInArrow(build_requests, _REQUEST_SCHEMA)
        responses = requests.groupBy("bucket").applyInArrow(
            _aggregate_key_counts, _RESPONSE_SCHEMA
        )
        return (
            self._grouped()
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(apply_responses, schema)
        )

    def _grouped(self) -> GroupedData:
        rows = self.docs.select(
            *row_key_columns(), text_or_empty().cast("binary").alias("text")
        )
        return rows.withColumn(
            "shard", F.pmod(F.hash("doc_id", "text_hash"), F.lit(self.count))
        ).groupBy("shard")


def _aggregate_key_counts(blocks: pa.Table) -> pa.Table:
    counts, offsets = unpack(blocks["counts"], np.uint32)
    keys = np.zeros((len(counts), 4), "<u2")
    keys[:, :3] = unpack(blocks["keys"], np.uint16)[0].reshape(-1, 3)
    codes = np.unique_inverse(keys.view("<u8").ravel()).inverse_indices
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    repeated_idx = np.flatnonzero(totals > 1)
    responses = {
        "shard": blocks["shard"],
        "bucket": blocks["bucket"],
        "is_repeated": pack(totals > 1, offsets),
        "totals": pack(totals[repeated_idx], np.searchsorted(repeated_idx, offsets)),
    }
    return pa.table(responses)
