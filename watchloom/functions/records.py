"""Schemaless records.

A record is a ``MAP<STRING, VARIANT>`` of its top-level fields. Unlike a fixed schema, this distinguishes a missing
key (SQL null) from a null value (variant null), and the string ``"200"`` from the number ``200``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.numbers import parse_decimal

RECORD_TYPE = "map<string, variant>"


def parse_json_object(text: Column) -> Column:
    """Parse exactly one valid JSON object into a record, or return null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    and followed by its own checksum, which parses as the second element only if there is no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        checksum_matches = F.try_variant_get(parsed, "$[1]", "string") == checksum
        return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", RECORD_TYPE))

    return F.transform(F.array(wrapped), validate_and_unwrap)[0]


def field(record: Column | str, name: str) -> Column:
    """Return a top-level field, or SQL null if it is missing. Dots in ``name`` are not path separators."""
    return F.try_element_at(record, F.lit(name))


def coalesce_fields(record: Column | str, *names: str) -> Column:
    """Return the value of the first field in ``names`` that is present and not null."""
    values = (field(record, name) for name in names)
    return F.coalesce(*(F.when(~F.is_variant_null(value), value) for value in values))


def value_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    json_types = F.expr(
        "map('VOID', 'null', 'BOOL', 'boolean', 'BIGI', 'number', 'DECI', 'number', 'DOUB', 'number',"
        " 'STRI', 'string', 'ARRA', 'array', 'OBJE', 'object')"
    )
    return F.try_element_at(json_types, F.substring(F.schema_of_variant(value), 1, 4))


def as_text(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a number or boolean (as 0 or 1) to double. Return null for other types."""
    return F.when(F.schema_of_variant(value) != "STRING", value.try_cast("double"))


def coerce_numeric(value: Column) -> Column:
    """Cast a number or numeric string to double. Return null for other values."""
    return parse_decimal(value.cast("string"))
