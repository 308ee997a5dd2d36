"""Token counts cached by content digest, so each distinct text is tokenized only once, within and across runs."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.llm.corpus import (
    map_texts,
    store,
    temporary_store,
    prepare_text_rows,
    text_or_empty,
)
from watchloom.llm.tokenizer import (
    ID_BYTES,
    TEXT_BYTES_PER_CALL,
    Tokenizer,
    broadcast_tokenizer,
)
from watchloom.operators.joins import null_safe_join, join_skewed
from watchloom.sources.store import OutputFolder

_KEY = ["tokenizer", "content"]
_CACHE_SCHEMA = "tokenizer STRING, content BINARY, n_tokens BIGINT"


def _cache_key(tokenizer: Tokenizer) -> list[Column]:
    """Return digests of the tokenizer and the text. The text is normalized only in ways that preserve its tokens."""
    text = text_or_empty()
    if tokenizer.drops_spaces:
        text = F.trim(F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return [
        F.lit(tokenizer.version).alias("tokenizer"),
        F.unhex(F.sha2(text, 256)).alias("content"),
    ]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, including duplicates and rows with a null ID.

    Texts are not truncated, and a null text has zero bytes and tokens. Counts are read from the cache in ``cache_dir``,
    and counts for new texts are appended to it. By default, the cache starts empty in a new shared folder. Entries are
    scoped to the model and library version, and duplicate entries from concurrent runs are harmless.
    """
    spark = docs.sparkSession
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    key_cols = _cache_key(get_tokenizer())
    cache = OutputFolder(spark, cache_dir).table("token_counts", ["tokenizer"])

    def read_cache() -> DataFrame:
        return cache.read(StructType.fromDDL(_CACHE_SCHEMA)).filter(
            F.col("tokenizer") == get_tokenizer().version
        )

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        return [pc.divide(pc.binary_length(get_tokenizer().encode(texts)), ID_BYTES)]

    digests = store(
        docs.select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            *key_cols
        )
    )
    with temporary_store(spark) as materialize:
        distinct_keys = digests.groupBy(*_KEY).agg(F.min("doc_id").alias("doc_id"))
        # Materialize the cache misses so Spark knows their size and can avoid shuffling the text when there are few.
        cache_misses = materialize(
            distinct_keys.join(read_cache(), _KEY, "left_anti").drop("tokenizer")
        )
        if not cache_misses.isEmpty():
            uncached_docs = null_safe_join(
                docs.select("doc_id", "text", *key_cols),
                cache_misses,
                ["doc_id", "content"],
                "left_semi",
            )
            counts = map_texts(
                prepare_text_rows(uncached_docs, _KEY),
                count_batch_tokens,
                "n_tokens BIGINT",
                TEXT_BYTES_PER_CALL,
            )
            cache.writer(counts).mode("append").save(cache.path)
    return join_skewed(digests, read_cache().distinct(), _KEY).select(
        "doc_id", "n_bytes", "n_tokens"
    )
