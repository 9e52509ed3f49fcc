"""Data quality checks to run before writing data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.schemas import Schema, to_ddl


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if there is none."""
    return coalesce(*[when(is_violated, name) for name, is_violated in rules.items()])


def any_null(first_col: str, *other_cols: str) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return (
        isnull(first_col) | any_null(*other_cols) if other_cols else isnull(first_col)
    )


def check_schema(df: DataFrame, expected: Schema) -> dict[str, str]:
    """Return 'ok', 'missing' or 'wrong_type' for each expected column, without reading data.

    Names must match exactly. Extra columns, column order and nullability are ignored.
    """
    actual_types = dict(df.dtypes)

    def check_column(name: str, expected_type: DataType) -> str:
        if name not in actual_types:
            return "missing"
        return (
            "ok" if actual_types[name] == expected_type.simpleString() else "wrong_type"
        )

    return {
        field.name: check_column(field.name, field.dataType)
        for field in DataType.fromDDL(to_ddl(expected))
    }


def _aggregate_to_rows(df: DataFrame, metrics: Iterable[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return one row per struct."""
    return df.agg(array(*metrics).alias("findings")).select(inline("findings"))


def count_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return the non-null count, length violation count and longest length for each given string column."""

    def build_metrics(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(max_lengths[name]).alias("max_length"),
            count(name).alias("checked"),
            count_if(length(name) > max_lengths[name]).alias("violations"),
            F.max(length(name)).alias("longest"),
        )

    return _aggregate_to_rows(df, map(build_metrics, max_lengths))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and distinct non-null count for each column."""

    def build_metrics(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
            count_distinct(name).alias("distinct_count"),
        )

    return _aggregate_to_rows(df, map(build_metrics, df.columns))
