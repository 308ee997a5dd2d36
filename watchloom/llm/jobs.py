"""Jobs that run each operator on a full table in a data directory, reporting hashes instead of texts and token ids.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.llm import (
    bpe,
    exact_dedup,
    html_text,
    language_id,
    near_dedup,
    packing,
    quality,
    repeats,
    sharding,
)
from watchloom.llm.token_counts import count_tokens
from watchloom.session import configure, spread

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents.parquet``, with at least ``doc_id``, ``text`` and ``lang``, in enough partitions for every core."""
    return spread(
        configure(spark).read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash the token ids and the decoded text."""
    round_trip_df = bpe.round_trip(
        read_documents(spark, data_dir), _get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("ARRAY<STRING>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the size of its exact-duplicate group and the id of the retained document."""
    return exact_dedup.label_exact_duplicates(
        read_documents(spark, data_dir)
    ).withColumnRenamed("digest", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on 75% of the documents, predict on all of them, and flag the held-out 25%."""
    docs = read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~is_held_out))
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 400-byte substrings, and hash the remaining content.

    A duplicated passage can be shorter than 400 bytes, so ``n_passage_bytes`` counts the bytes in repeated runs of
    more than 50 words, whether or not they are removed.
    """
    passage_bytes = F.aggregate(
        "passages", F.lit(0), lambda total, span: total + (span["end"] - span["begin"])
    )
    return repeats.find_repeats(
        read_documents(spark, data_dir), length=400, words=51
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        _get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        cache_dir,
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and evaluate each document on the base rules and distance to its language's reference."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "reference",
        "class_distance",
        "word_distance",
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into context-length sequences and return each piece with its token ``ids`` and their checksum."""
    tokenizer_path = _get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its near-duplicate cluster (weighted Jaccard similarity >= 0.8 on 5-word shingles)."""
    return near_dedup.label_near_duplicates(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = spread(
        configure(spark).read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )
    return html_text.extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 16, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a ``slot`` within it, balancing the shards by byte size.

    With this strategy, a document's assignment after adding a shard depends on the stored shard map rather than on
    its id alone, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_documents(spark, data_dir), shards, map_dir
    ).select(
        "doc_id",
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
