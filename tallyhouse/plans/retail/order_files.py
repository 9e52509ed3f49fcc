"""Parse point-of-sale order exports, handling byte order marks, comments and extra whitespace."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_replace, size

from tallyhouse.functions.parsing import (
    csv_fields,
    prevent_filter_pushdown,
    parse_integer,
)
from tallyhouse.functions.text import empty_as_null, strip
from tallyhouse.operators.quality import first_failed_rule
from tallyhouse.reporting import report
from tallyhouse.sources.files import read_lines

HEADER = ["Order", "User"]


def parse_order_lines(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse lines into (file_name, order_no, user_name, skipped); `skipped` is the skip reason or null."""
    line, fields = col("line"), col("fields")
    order_no = parse_integer(get(fields, 0))
    skip_reason = first_failed_rule(
        {
            "comment": line.startswith("#"),
            "blank": strip(line) == "",
            "header": fields == lit(HEADER),
            "malformed": order_no.isNull() | (size(fields) != len(HEADER)),
        }
    )
    return (
        lines.withColumn("line", regexp_replace(line, r"\A\x{FEFF}", ""))
        .withColumn(
            "fields", prevent_filter_pushdown(csv_fields(line, delimiter, trim=True))
        )
        .select(
            "file_name",
            order_no.alias("order_no"),
            empty_as_null(get(fields, 1)).alias("user_name"),
            skip_reason.alias("skipped"),
        )
    )


def load_order_files(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read order files as (file_name, order_no, user_name) and log the number of malformed lines."""
    lines = parse_order_lines(read_lines(spark, path), delimiter)
    malformed_count = lines.filter(col("skipped") == "malformed").count()
    report(
        "order_files_read",
        logging.WARNING if malformed_count else logging.INFO,
        path=path,
        malformed=malformed_count,
    )
    return lines.filter(col("skipped").isNull()).drop("skipped")
