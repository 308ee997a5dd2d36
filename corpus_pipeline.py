"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is written to shared storage as Parquet and read back, so losing an executor recomputes at most
part of one stage. Every stage except the last preserves its input schema, including any extra columns, and all stages
accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.llm import exact_dedup, jobs, near_dedup, quality, repeats
from watchloom.llm.corpus import store

# A repeated span is a duplicate passage if it has over 50 words of any length, or the typical byte size of 50 words.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short and repetitive texts, and those that do not resemble prose in their language."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the highest ID per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ID per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, drop documents left empty, and recompute ``n_chars``."""
    deduped_df = repeats.remove_repeats(docs, PASSAGE_BYTES, words=PASSAGE_WORDS)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with token IDs and positions. Null text yields only the EOS token."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, and return the packed pieces."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
