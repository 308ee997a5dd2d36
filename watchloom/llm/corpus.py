"""Shared helpers for corpus operators: text expressions, chunked Python processing and intermediate tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchloom.llm.arrays import run_starts
from watchloom.session import scratch_dir

# Approximate amount of text a Python task processes at a time. Larger documents are not split.
CHUNK_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Store = Callable[[DataFrame], DataFrame]


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def row_key_columns() -> list[Column]:
    """Return the composite key ``(doc_id, text_hash)``, which distinguishes rows with null or duplicate ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Catalyst would re-evaluate it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prepare_text_rows(
    rows: DataFrame, key_cols: Sequence[Column | str], text_col: str = "text"
) -> DataFrame:
    """Select keys and text for a Python task, replacing invalid UTF-8 with U+FFFD. Caps Arrow batch size if unset."""
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, 4 * CHUNK_BYTES)
    return rows.select(
        *key_cols, F.make_valid_utf8(text_or_empty(text_col)).alias("text")
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes of text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            run_starts((np.cumsum(lengths) - lengths) // chunk_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    texts_df: DataFrame,
    kernel: Callable[[pa.Array], Sequence[Any]],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``kernel`` on chunks of :func:`prepare_text_rows` output, replacing text with the ``output_ddl`` columns."""
    schema = StructType(
        [*texts_df.drop("text").schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *kernel(chunk["text"])],
                schema=arrow_schema,
            )

    return texts_df.mapInArrow(process_batches, schema)


def broadcast_lazy_singleton(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast ``args`` and return a getter that lazily calls ``factory(*args)`` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_instance


class MemoCache(dict):
    """Bounded cache where ``cache[word]`` returns ``compute(word)``. Only short words are cached."""

    def __init__(
        self,
        compute: Callable[[bytes], bytes],
        capacity: int = 1_000_000,
        max_word_bytes: int = 40,
    ) -> None:
        self.compute = compute
        self.capacity = capacity
        self.max_word_bytes = max_word_bytes

    def __missing__(self, word: bytes) -> bytes:
        value = self.compute(word)
        if len(word) <= self.max_word_bytes:
            if len(self) >= self.capacity:
                # Frequent words tend to appear early, so evict the newest entries.
                for _ in range(self.capacity // 8 + 1):
                    self.popitem()
            self[word] = value
        return value


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back to truncate lineage and free shuffle files."""
    spark = rows.sparkSession
    path = f"{folder or scratch_dir(spark)}/{uuid.uuid4().hex}"
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`store` function bound to a new temporary directory, which is deleted on exit."""
    temp_dir = scratch_dir(spark)
    try:
        yield partial(store, folder=temp_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
