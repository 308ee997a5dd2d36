"""Text embeddings from feature hashing, random indexing of the corpus, or a user-supplied sentence model."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.functions.hashing import md5_prefix_to_long
from watchloom.functions.text import unicode_terms
from watchloom.functions.vectors import unit_vector
from watchloom.operators.joins import broadcast_if_small, join_skewed
from watchloom.session import materialize

# Maps a batch of texts to a matrix with one row per text. Runs on the executors.
TextEncoder = Callable[[Sequence[str]], np.ndarray]

LEXICAL_DIMENSIONS = 768
HASHED_DIMENSIONS = 256

_WINDOWS_PER_CALL = 32
# Maps each possible sentence transformer input to the matching field of a tokenizer encoding.
_MODEL_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def with_embedding(
    df: DataFrame, text_col: str, output_col: str, encoder: TextEncoder | None = None
) -> DataFrame:
    """Embed ``text_col`` with ``encoder`` and add the result as ``output_col``.

    The default is a unit vector of hashed word counts, which needs no model or Python UDF but captures no semantics.
    """
    if encoder is None:
        tokenized = df.withColumn(
            "_words", F.regexp_extract_all(F.lower(text_col), F.lit(r"(?U)\w+|\S"), 0)
        )
        hashed = HashingTF(
            inputCol="_words", outputCol="_counts", numFeatures=HASHED_DIMENSIONS
        ).transform(tokenized)
        normalized = Normalizer(inputCol="_counts", outputCol="_unit").transform(hashed)
        return normalized.withColumn(
            output_col, vector_to_array("_unit", "float32")
        ).drop("_words", "_counts", "_unit")

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(np.asarray(encoder(texts.tolist()), np.float32)))

    return df.withColumn(output_col, F.pandas_udf(encode, "array<float>")(text_col))


class OnnxSentenceEncoder:
    """A sentence transformer exported as ``model.onnx`` and ``tokenizer.json``, with mean pooling.

    Texts longer than the model's window are encoded in multiple windows rather than truncated. On a cluster,
    ``model_dir`` must be on a shared file system.
    """

    def __init__(self, spark: SparkSession, model_dir: str, window: int = 256) -> None:
        spark.sparkContext.addFile(model_dir, recursive=True)
        self.folder = model_dir.rstrip("/").rsplit("/", 1)[-1]
        self.window = window
        self.loaded = None

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        self.loaded = self.loaded or self._load()
        tokenizer, model = self.loaded
        input_names = [model_input.name for model_input in model.get_inputs()]
        encodings = tokenizer.encode_batch(list(texts))
        windows = [
            (row, window)
            for row, encoding in enumerate(encodings)
            for window in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda entry: len(entry[1]))

        def sum_token_embeddings(batch: Sequence) -> np.ndarray:
            for window in batch:
                window.pad(max(len(batch[-1]), 1))
            inputs = {
                name: np.array([getattr(window, field) for window in batch], np.int64)
                for name, field in _MODEL_INPUTS.items()
            }
            hidden_states = model.run(
                None, {name: inputs[name] for name in input_names}
            )[0]
            return (hidden_states * inputs["attention_mask"][..., None]).sum(axis=1)

        row_indices, sorted_windows = zip(*windows)
        window_sums = np.concatenate(
            [
                sum_token_embeddings(batch)
                for batch in itertools.batched(sorted_windows, _WINDOWS_PER_CALL)
            ]
        )
        sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(sums, list(row_indices), window_sums)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)

    def _load(self) -> tuple:
        import onnxruntime
        import tokenizers

        folder = SparkFiles.get(self.folder)
        tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(f"{folder}/model.onnx", options)


def build_lexical_vectors(
    texts: DataFrame, key: str, dimensions: int = LEXICAL_DIMENSIONS
) -> DataFrame:
    """Return ``(key, dimensions, weights)``, encoding each ``text`` as a sparse unit vector of hashed term counts."""
    return (
        texts.select(key, F.explode(unicode_terms("text")).alias("term"))
        .groupBy(
            key,
            (md5_prefix_to_long("term") % dimensions).cast("int").alias("dimension"),
        )
        .count()
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "count"))).alias(
                "entries"
            )
        )
        .select(
            key,
            F.col("entries.dimension").alias("dimensions"),
            unit_vector("entries.count").alias("weights"),
        )
    )


def with_learned_embedding(
    texts: DataFrame, keys: Sequence[str], dimensions: int = 48
) -> DataFrame:
    """Add an ``embedding`` learned from the corpus by reflective random indexing (Cohen et al., 2010).

    Each term starts with a random vector. Three TF-IDF weighted sums then compute document vectors from term vectors,
    new term vectors from those, and the final document vectors. Texts whose terms occur in similar contexts get similar
    embeddings, in any language and even with no terms in common. The vocabulary never has to fit on one machine.
    """
    keys = list(keys)
    dimension_cols = [f"d{axis}" for axis in range(dimensions)]
    term_counts = (
        texts.select(*keys, F.explode(unicode_terms("text")).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )
    doc_frequencies = term_counts.groupBy("term").agg(F.count("*").alias("texts"))
    idf = F.log((texts.agg(F.count("*")).scalar() + 1) / F.col("texts"))
    weight = (F.log1p("count") * idf).alias("weight")
    tfidf = materialize(
        join_skewed(term_counts, broadcast_if_small(doc_frequencies), ["term"]).select(
            *keys, "term", weight
        )
    )

    def aggregate_vectors(
        df: DataFrame, group_cols: list[str], component_expr: Callable[[int], str]
    ) -> DataFrame:
        weighted_sums = (
            F.expr(f"sum(weight * {component_expr(axis)}) AS d{axis}")
            for axis in range(dimensions)
        )
        sums = df.groupBy(*group_cols).agg(*weighted_sums)
        return sums.select(
            *group_cols, unit_vector(F.array(*dimension_cols)).alias("vector")
        )

    initial_doc_vectors = aggregate_vectors(
        tfidf,
        keys,
        lambda axis: f"(bit_get(xxhash64(term, {axis // 64}), {axis % 64}) - 0.5d)",
    )
    term_vectors = aggregate_vectors(
        tfidf.join(initial_doc_vectors, keys), ["term"], lambda axis: f"vector[{axis}]"
    )
    doc_vectors = aggregate_vectors(
        join_skewed(tfidf, term_vectors, ["term"]), keys, lambda axis: f"vector[{axis}]"
    )
    embedding = F.coalesce("vector", F.array_repeat(F.lit(0.0), dimensions)).cast(
        "array<float>"
    )
    return texts.join(doc_vectors, keys, "left").select(
        *texts.columns, embedding.alias("embedding")
    )
