"""Purchase reports from extracts: users as CSV, orders as CSV or Parquet, stores as JSON documents."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.retail.daily_load import SALES_TABLE
from tallyhouse.plans.retail.sales import (
    purchases_by_gender,
    purchases_by_user,
    store_sales,
)
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sinks.files import write_csv
from tallyhouse.sinks.prepared_table import PreparedTable
from tallyhouse.sources.files import (
    object_path,
    read_csv,
    read_csv_text,
    read_documents,
    read_parquet,
)
from tallyhouse.workspace import run_concurrently


def _read_daily_orders(spark: SparkSession, path: str, day: date) -> DataFrame:
    return read_parquet(spark, path, TABLE_SCHEMAS["shop_orders"]).filter(
        col("date_purchased") == day
    )


def _read_users_and_orders(
    spark: SparkSession, users: str, orders: str, delimiter: str
) -> list[DataFrame]:
    """Read and validate the user and order CSV extracts concurrently."""
    paths = {"shop_users": users, "shop_orders": orders}
    read_tasks = [
        partial(read_csv, spark, path, TABLE_SCHEMAS[name], delimiter)
        for name, path in paths.items()
    ]
    return run_concurrently(spark, read_tasks)


def _export_report(
    df: DataFrame, out: str, name: str, delimiter: str = ","
) -> DataFrame:
    path = write_csv(df, out, name, delimiter)
    # The output files are small, so reading each in a single task has negligible cost.
    raw_df = read_csv_text(df.sparkSession, path, delimiter, multi_line=True)
    return raw_df.select([col(name).cast(dtype) for name, dtype in df.dtypes])


def report_daily_gender_purchases(
    spark: SparkSession,
    users: str,
    orders: str,
    out: str,
    delimiter: str = ",",
    input_delimiter: str = ",",
) -> DataFrame:
    """Count purchases per day and gender from two CSV extracts, as CSV in `<out>/gender_purchases`."""
    counts = purchases_by_gender(
        *_read_users_and_orders(spark, users, orders, input_delimiter)
    )
    return _export_report(counts, out, "gender_purchases", delimiter)


def report_user_purchases(
    spark: SparkSession,
    users: str,
    orders: str,
    out: str,
    delimiter: str = ",",
    input_delimiter: str = ",",
) -> DataFrame:
    """Count purchases per user from two CSV extracts; write CSV to `<out>/user_purchases`."""
    counts = purchases_by_user(
        *_read_users_and_orders(spark, users, orders, input_delimiter)
    )
    return _export_report(counts, out, "user_purchases", delimiter)


def report_day_gender_purchases(
    spark: SparkSession,
    day: date,
    users_location: str,
    users_object: str,
    orders_location: str,
    orders_object: str,
    out: str,
) -> DataFrame:
    """Count one day's purchases per gender from a user CSV and Parquet order history in object storage.

    The counts are written as CSV to `<out>/gender_purchases_YYYYMMDD`.
    """
    counts = purchases_by_gender(
        read_csv(
            spark,
            object_path(users_location, users_object),
            TABLE_SCHEMAS["shop_users"],
        ),
        _read_daily_orders(spark, object_path(orders_location, orders_object), day),
    )
    return _export_report(counts, out, f"gender_purchases_{day:%Y%m%d}")


def load_day_store_sales(
    spark: SparkSession,
    day: date,
    users: str,
    orders: str,
    stores: str,
    out: str,
    table: str = SALES_TABLE,
) -> DataFrame:
    """Create or replace a catalog table with one day's purchases per store, gender and loyalty."""
    sales = store_sales(
        read_csv(spark, users, TABLE_SCHEMAS["shop_users"]),
        _read_daily_orders(spark, orders, day),
        read_documents(spark, stores, TABLE_SCHEMAS["shop_stores"]),
    )
    prepared_table = PreparedTable(spark, f"{out}/{SALES_TABLE}")
    written_df = prepared_table.replace(sales)
    prepared_table.register(table)
    return written_df
