"""Column functions for embeddings stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import column, is_true
from watchloom.functions.numbers import is_finite

EMBEDDING_SIZE = 32


def is_usable(vector: Column | str, size: int = EMBEDDING_SIZE) -> Column:
    """Return true if the vector has ``size`` elements, all finite and at least one non-zero."""
    all_finite = F.forall(vector, lambda x: is_finite(x))
    return is_true(
        (F.size(vector) == size) & all_finite & F.exists(vector, lambda x: x != 0)
    )


def unit_vector(vector: Column | str) -> Column:
    """L2-normalize the vector in double precision. Zero vectors are left unchanged."""
    values = column(vector).cast("array<double>")

    def normalize(squared_norm: Column) -> Column:
        return F.when(
            squared_norm > 0, F.transform(values, lambda x: x / F.sqrt(squared_norm))
        ).otherwise(values)

    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x, normalize)
