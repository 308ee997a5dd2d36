"""Filter records by compiling required fields, allow-lists and comparisons into a single predicate.

Values of different types are never coerced. They are treated as unequal and unordered, so they pass ``!=`` and fail
every other comparison. A missing field fails all comparisons.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from watchloom.functions import records
from watchloom.functions.columns import all_of, any_of, is_true
from watchloom.functions.numbers import is_finite
from watchloom.settings import Comparison, FilterSettings

# Comparisons that require an orderable type; ``==`` and ``!=`` apply to values of any type.
ORDERING_OPERATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


class RecordFields:
    """Field accessor for the schemaless ``record`` column. A key with a null value counts as present."""

    def has(self, name: str) -> Column:
        return F.map_contains_key("record", name)

    def test(self, name: str, op: Any, literal: Any) -> Column:
        value = records.field("record", name)
        if isinstance(literal, str):
            return op(records.as_text(value), literal)
        if isinstance(literal, int | float):
            return op(records.as_number(value), float(literal))
        is_equal = F.to_json(value) == F.to_json(
            F.parse_json(F.lit(json.dumps(literal)))
        )
        return is_equal if op is operator.eq else F.lit(False)


class TypedFields:
    """Field accessor for a typed table, where null means missing. ``columns`` maps field names to column names."""

    def __init__(self, rows: DataFrame, columns: Mapping[str, str]) -> None:
        schema_fields = {field.name: field for field in rows.schema}
        self.fields = schema_fields | {
            name: schema_fields[column] for name, column in columns.items()
        }

    def has(self, name: str) -> Column:
        return self._column(name).isNotNull() if name in self.fields else F.lit(False)

    def test(self, name: str, op: Any, literal: Any) -> Column:
        data_type = self.fields[name].dataType if name in self.fields else None
        if isinstance(literal, str) and isinstance(data_type, StringType):
            return op(self._column(name), literal)
        if isinstance(literal, int | float) and isinstance(
            data_type, NumericType | BooleanType
        ):
            numeric_value = self._column(name).cast("double")
            return op(numeric_value, float(literal)) & is_finite(numeric_value)
        return F.lit(False)

    def _column(self, name: str) -> Column:
        return F.col(f"`{self.fields[name].name}`")


Fields = RecordFields | TypedFields


def matches_rule(fields: Fields, rule: Comparison) -> Column:
    """Build the predicate for ``rule``. A rule with an unknown operator matches no rows."""
    if rule.operator == "==":
        return fields.test(rule.field, operator.eq, rule.value)
    if rule.operator == "!=":
        return fields.has(rule.field) & ~is_true(
            fields.test(rule.field, operator.eq, rule.value)
        )
    if rule.operator in ORDERING_OPERATORS:
        return fields.test(rule.field, ORDERING_OPERATORS[rule.operator], rule.value)
    return F.lit(False)


def passes_filter(fields: Fields, settings: FilterSettings) -> Column:
    allow_lists = {
        "severity": settings.severity_allow,
        "service": settings.service_allow,
    }
    return all_of(
        [
            *(fields.has(name) for name in settings.required_fields),
            *(
                any_of(
                    fields.test(name, operator.eq, value) for value in allowed_values
                )
                for name, allowed_values in allow_lists.items()
                if allowed_values
            ),
            *(matches_rule(fields, rule) for rule in settings.filter_rules),
        ]
    )


def filter_records(raw_records: DataFrame, settings: FilterSettings) -> DataFrame:
    return raw_records.filter(passes_filter(RecordFields(), settings))


def filter_typed(
    rows: DataFrame, settings: FilterSettings, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply the record filter to a typed table, where the predicate is pushed down to the scan."""
    return rows.filter(passes_filter(TypedFields(rows, columns or {}), settings))


def count_rule_outcomes(
    raw_records: DataFrame, rules: Sequence[Comparison]
) -> DataFrame:
    """Count the records each rule would keep and reject on its own, in a single scan."""
    outcomes = (
        F.struct(
            F.lit(rule.field).alias("field_name"),
            F.lit(rule.operator).alias("operator"),
            F.count_if(matches_rule(RecordFields(), rule)).alias("kept"),
        )
        for rule in rules
    )
    counts = raw_records.agg(
        F.array(*outcomes).alias("outcomes"), F.count("*").alias("total")
    )
    return counts.selectExpr("inline(outcomes)", "total").selectExpr(
        "* EXCEPT (total)", "total - kept AS rejected"
    )
