"""Reports on profile files with the line format `User,Gender,Age,City-ST-Zip,YYYY/MM/DD`.

The files are unquoted and often incomplete. Each report extracts one item from every line that
contains the required field, without validation.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    get,
    lower,
    sort_array,
    split,
    when,
)

from tallyhouse.functions.parsing import prevent_filter_pushdown
from tallyhouse.functions.text import replace, single_quote, strip
from tallyhouse.sinks.files import write_lines
from tallyhouse.sources.files import read_lines
from tallyhouse.workspace import cached, checkpoint, run_concurrently

# The prefix that identifies a profile file's header, and the header of the marketing file.
HEADER_PREFIX = "User,"
MARKETING_HEADER = "User;Gender;Age;Address;Date joined"
# The subdirectory of `out` that each report is written to.
OUTPUT_NAMES = {
    "formatted": "marketing_format",
    "gender": "gender_totals",
    "date": "customer_totals",
    "state": "state_totals",
}


def extract_report_items(line: Column) -> dict[str, Column]:
    """Extract each report's item from a line; null for headers and lines with too few fields."""
    fields = when(~line.startswith(HEADER_PREFIX), split(line, ","))
    user, gender, age, address, date_joined = (
        strip(get(fields, index)) for index in range(5)
    )
    date_joined = replace(date_joined, "/", "-")
    formatted = concat_ws(
        ";", user, lower(gender), age, replace(address, "-", ","), date_joined
    )
    return {
        "formatted": when(date_joined.isNotNull(), formatted),
        "gender": gender,
        "date": date_joined,
        "state": get(split(address, "-"), 1),
    }


def format_marketing_lines(lines: DataFrame) -> DataFrame:
    """Convert headers and complete profiles to the format `User;gender;Age;City,ST,Zip;YYYY-MM-DD`."""
    line = col("line")
    header = when(line.startswith(HEADER_PREFIX), MARKETING_HEADER)
    formatted = prevent_filter_pushdown(
        header.otherwise(extract_report_items(line)["formatted"])
    )
    return lines.select(formatted.alias("line")).dropna()


def count_report_items(lines: DataFrame, reports: Sequence[str]) -> DataFrame:
    """Count items for several reports in a single pass, returning (report, item, total)."""
    items = extract_report_items(col("line"))
    wide_df = lines.select([items[name].alias(name) for name in reports])
    long_df = wide_df.unpivot([], list(reports), "report", "item").dropna(subset="item")
    return long_df.groupBy("report", "item").agg(count("*").alias("total"))


def add_shares(counts: DataFrame) -> DataFrame:
    """Add each item's share of the total, rounded half to even to two decimal places."""
    share = col("total").cast("decimal(19,0)") / counts.agg(F.sum("total")).scalar()
    return counts.withColumn("share", bround(share, 2).cast("decimal(3,2)"))


def _format_count_lines(counts: DataFrame) -> DataFrame:
    """Format counts as lines such as `('OH', 6)`."""
    return counts.select(
        format_string("(%s, %s)", single_quote(col("item")), "total").alias("line")
    )


def _format_share_line(counts: DataFrame) -> DataFrame:
    """Format shares as a single line such as `('gender', {'Female': 0.52, 'Male': 0.48})`."""
    entry = format_string(
        "%s: %s", single_quote(col("item")), col("share").cast("double")
    )
    entries = array_join(sort_array(collect_list(entry)), ", ")
    return add_shares(counts).agg(
        format_string("('gender', {%s})", entries).alias("line")
    )


def _write_report(name: str, lines: DataFrame, counts: DataFrame, out: str) -> None:
    if name == "formatted":
        write_lines(format_marketing_lines(lines), out, OUTPUT_NAMES[name])
    else:
        formatter = _format_share_line if name == "gender" else _format_count_lines
        write_lines(
            formatter(counts.filter(col("report") == name)), out, OUTPUT_NAMES[name]
        )


def _run_count_report(spark: SparkSession, name: str, path: str, out: str) -> DataFrame:
    lines = read_lines(spark, path)
    counts = checkpoint(count_report_items(lines, [name]))
    _write_report(name, lines, counts, out)
    return counts


def write_marketing_file(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Convert profile files to the marketing format and return the written lines."""
    output_path = write_lines(
        format_marketing_lines(read_lines(spark, path)), out, OUTPUT_NAMES["formatted"]
    )
    return read_lines(spark, output_path).select("line")


def write_gender_split(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write each gender's share of the profiles as one line."""
    shares = add_shares(_run_count_report(spark, "gender", path, out))
    return shares.select(
        col("item").alias("gender"), col("total").alias("profiles"), "share"
    )


def write_join_date_counts(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the number of customers who joined on each day."""
    return (
        _run_count_report(spark, "date", path, out)
        .select("item", "total")
        .toDF("date_joined", "customers")
    )


def write_state_counts(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the number of customers in each state."""
    return (
        _run_count_report(spark, "state", path, out)
        .select("item", "total")
        .toDF("state", "customers")
    )


def write_profile_reports(
    spark: SparkSession,
    path: str,
    out: str,
    reports: Sequence[str] = tuple(OUTPUT_NAMES),
) -> DataFrame:
    """Write each requested report to its own directory, scanning the profile files only once."""
    if unknown := set(reports) - set(OUTPUT_NAMES):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(OUTPUT_NAMES)}"
        )
    with cached(read_lines(spark, path).select("line")) as lines:
        counts = checkpoint(count_report_items(lines, reports))
        run_concurrently(
            spark,
            [partial(_write_report, name, lines, counts, out) for name in reports],
        )
    return counts
