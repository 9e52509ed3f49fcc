"""Validity checks that detect feed records that cannot be loaded."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, when

from tallyhouse.functions.text import replace
from tallyhouse.operators.quality import first_failed_rule, count_length_violations
from tallyhouse.plans.usage.decoding import billing_rules, decode_messages
from tallyhouse.plans.usage.records import BILLING_FEEDS
from tallyhouse.schemas import (
    LENGTH_LIMITS,
    MESSAGE_ID_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
)
from tallyhouse.sinks.files import quarantine
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_output_path, repartition_small_scan

# The number of comma-separated fields in a complete line of each feed.
MIN_FIELD_COUNTS = {"cdr_data": 8, "cdr_voice": 6, "profiles": 5, "order_names": 2}
LINE_KINDS = ("header", "comment", "short", "kept")


def landing_file_audit(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Count each landing file's lines by kind and quarantine those with too few fields."""
    line = col("line")
    min_fields = coalesce(
        *[when(col("feed") == feed, count) for feed, count in MIN_FIELD_COUNTS.items()]
    )
    num_fields = octet_length(line) - octet_length(replace(line, ",", "")) + 1
    skip_rules = {
        "header": col("line_no") == 1,
        "comment": line.startswith("#"),
        "short": num_fields < min_fields,
    }
    kind = col("kind")
    lines = (
        read_table(spark, tables, "landing_lines")
        .filter(col("feed").isin(*MIN_FIELD_COUNTS))
        .withColumn("kind", coalesce(first_failed_rule(skip_rules), lit("kept")))
    )
    short_lines = lines.filter(kind == "short").select(
        "feed", "file_name", "line_no", "line"
    )
    quarantine(
        short_lines, out or new_output_path(spark, "landing_audit"), "short_lines"
    )
    counts = [count_if(kind == name).alias(f"{name}_lines") for name in LINE_KINDS]
    return lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("total_lines"), *counts
    )


def message_quarantine(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Quarantine each unbillable usage message once, with its rejection reason and raw payload."""
    out = out or new_output_path(spark, "bad_messages")
    messages = repartition_small_scan(read_table(spark, tables, "topic_messages"))
    rejected = decode_messages(messages, BILLING_FEEDS, billing_rules).dropna(
        subset="reason"
    )
    table = LogTable(spark, f"{out}/quarantine/usage_messages", REJECTED_MESSAGE_SCHEMA)
    table.append_absent(rejected, MESSAGE_ID_COLUMNS)
    return table.read()


def column_length_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Count values that exceed the length limits of their target database columns."""

    def check_table(table_name: str) -> DataFrame:
        df = read_table(spark, tables, table_name)
        df = df.select("after.*") if table_name == "crm_changes" else df
        return count_length_violations(df, LENGTH_LIMITS[table_name]).select(
            lit(table_name).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(check_table, LENGTH_LIMITS))
