"""Deterministic hash keys and pseudorandom values derived from row data, stable across reruns and task retries."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import column

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def fingerprint(*values: Column | str) -> Column:
    """Return a SHA-256 hash of ``values`` that distinguishes nulls from empty strings and respects field boundaries."""
    fields = (column(value).alias(f"v{index}") for index, value in enumerate(values))
    return F.sha2(F.to_json(F.struct(*fields), JSON_OPTIONS), 256)


def md5_prefix_to_long(text: Column | str) -> Column:
    """Return the first eight hex digits of the MD5 hash of ``text`` as a long."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_draw(key: Column | str, salt: str = "") -> Column:
    """Hash ``key`` to a uniform value in [0, 1). Different salts give independent draws."""
    prefix = f"{salt}:" if salt else ""
    return md5_prefix_to_long(
        F.concat(F.lit(prefix), column(key).cast("string"))
    ) / float(2**32)


def assign_weighted_class(draw: Column, weights: Mapping[str, float]) -> Column:
    """Return the first class whose cumulative weight is at least ``draw``, defaulting to the last class."""
    names = list(weights)
    class_weights = list(weights.values())
    cases = (
        F.when(draw <= math.fsum(class_weights[: index + 1]), name)
        for index, name in enumerate(names[:-1])
    )
    return F.coalesce(*cases, F.lit(names[-1]))
