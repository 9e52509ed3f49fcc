"""Apply user-supplied line transformations to text files, and count words."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    lit,
    split,
    transform,
    udf,
)

from tallyhouse.functions.text import strip, extract_words
from tallyhouse.sinks.files import write_lines
from tallyhouse.sources.files import read_lines
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import run_concurrently, repartition_small_scan

# Maps an input line to an array of zero or more output lines.
LineFunction = Callable[[Column], Column]


def identity(line: Column) -> Column:
    """Return the line unchanged, as a single-element array."""
    return array(line)


def fields(line: Column) -> Column:
    """Split the line on commas, trim each field and drop empty fields."""
    return array_remove(transform(split(line, ","), strip), "")


def make_line_udf(function: Callable[[str], Iterable[str]]) -> LineFunction:
    """Wrap a Python function as a line UDF, for logic that Spark's built-in functions cannot express."""
    return udf(lambda line: list(function(line)), "array<string>", useArrow=True)


def transform_text_files(
    spark: SparkSession, path: str, out: str, functions: Mapping[str, LineFunction]
) -> DataFrame:
    """Write each function's output lines to `<out>/<name>` and return them as (transform_name, line)."""
    lines = read_lines(spark, path)

    def run_transform(name: str, function: LineFunction) -> DataFrame:
        output_path = write_lines(
            lines.select(explode(function(col("line"))).alias("line")), out, name
        )
        return read_lines(spark, output_path).select(
            lit(name).alias("transform_name"), "line"
        )

    outputs = run_concurrently(
        spark,
        [
            partial(run_transform, name, function)
            for name, function in functions.items()
        ],
    )
    return reduce(DataFrame.unionByName, outputs)


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each word in a text column (case-sensitive)."""
    words = repartition_small_scan(df.select(column)).select(
        explode(extract_words(col(column))).alias("word")
    )
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def text_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count word occurrences across all documents."""
    return count_words(read_table(spark, tables, "documents"), "text")
