"""Tests for retail purchase reports, daily loads and order file ingestion."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.retail import reports
from tallyhouse.plans.retail.order_files import load_order_files
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.tables import table_path
from tests.build import read_text, write_text
from tests.compare import assert_rows_equal

DAY = date(2000, 1, 2)
RUN_TIME = datetime(2000, 3, 1, 6, 0, 0, 999)
ORDERS = [
    (1, 1, "tea, milk", DAY, 1),
    (1, 1, "tea, milk", DAY, 1),
    (2, 2, "", DAY, 2),
    (3, 2, None, date(1999, 12, 31), 1),
    (4, 3, "tea", DAY, 1),
    (5, 9, "tea", DAY, 1),
    (6, 1, "tea", None, None),
]


@pytest.fixture
def extracts(tmp_path, tables):
    users = [
        "user_id,name,gender,age,address,date_joined",
        "# user 2 was exported twice",
        '1,"Ames, Ada",female,30,Elm-OH-1,2000/01/01',
        "2,Bo,male,40,Oak-NY-2,1999-05-05",
        "2,Bo,male,40,Oak-NY-2,2000/02/30",
        "3,Cy,,50,Ash-NY-3,2000/01/01",
    ]
    orders = ["order_no,user_id,product_list,date_purchased,store_id"]
    orders += [
        ",".join("" if value is None else f'"{value}"' for value in order)
        for order in ORDERS
    ]
    stores = {
        "1": {
            "store_id": "1",
            "name": "North",
            "address": "1 High St, Elm,  Uplands ",
            "hours": "",
        },
        "2": {"store_id": "2", "name": "South", "address": "Lowlands"},
    }
    return SimpleNamespace(
        users=write_text(tmp_path / "users.csv", *users),
        orders_csv=write_text(tmp_path / "orders.csv", *orders),
        orders=table_path(tables.add("shop_orders", ORDERS), "shop_orders"),
        stores=write_text(tmp_path / "stores.json", json.dumps({"_default": stores})),
    )


def test_daily_gender_purchases_are_written_as_csv(spark, extracts, out):
    reports.report_daily_gender_purchases(
        spark, extracts.users, extracts.orders_csv, out, delimiter="|"
    )
    *lines, header = read_text(f"{out}/gender_purchases")
    assert header == "date_purchased|gender|total_purchases"
    assert lines == ["1999-12-31|male|2", "2000-01-02|female|2", "2000-01-02|male|2"]


def test_user_purchase_counts_include_join_fanout_from_duplicates(spark, extracts, out):
    counts_df = reports.report_user_purchases(
        spark, extracts.users, extracts.orders_csv, out
    )
    assert_rows_equal(counts_df, [(1, 3), (2, 4), (3, 1)])


def test_single_day_report_reads_inputs_by_object_key(
    spark, extracts, tables, tmp_path, out
):
    input_locations = (
        f"file:{tmp_path}",
        "users.csv",
        tables.path,
        "shop_orders.parquet",
    )
    counts_df = reports.report_day_gender_purchases(spark, DAY, *input_locations, out)
    assert_rows_equal(counts_df, [(DAY, "female", 2), (DAY, "male", 2)])
    assert reports.report_day_gender_purchases(
        spark, date(2001, 1, 1), *input_locations, out
    ).isEmpty()


def test_store_sales_join_csv_parquet_and_json_sources(spark, extracts, out):
    for _ in range(2):
        reports.load_day_store_sales(
            spark, DAY, extracts.users, extracts.orders, extracts.stores, out
        )
    stored_df = spark.table("sales_aggregated").drop("ingested_at")
    assert_rows_equal(
        stored_df,
        [
            (DAY, "Uplands", 1, "female", True, 2),
            (DAY, "Lowlands", 2, "male", False, 2),
        ],
    )


def corrupt_id_column(extracts, source, corruption_type):
    """Drop or rename an extract's ID column, or make its values non-numeric. Return the original column name."""
    column = "user_id" if source == "users" else "store_id"

    def corrupt_row(row):
        value = row.pop(column)
        return (
            row
            | {
                "dropped": {},
                "renamed": {"id": value},
                "mistyped": {column: f"no. {value}"},
            }[corruption_type]
        )

    path = Path(getattr(extracts, source))
    if source == "orders":
        rows = [corrupt_row(row) for row in pq.read_table(path).to_pylist()]
        pq.write_table(pa.Table.from_pylist(rows), next(path.glob("*.parquet")))
    elif source == "stores":
        documents = json.loads(path.read_text())["_default"]
        path.write_text(
            json.dumps(
                {
                    "_default": {
                        doc_id: corrupt_row(row) for doc_id, row in documents.items()
                    }
                }
            )
        )
    else:
        row = corrupt_row(
            dict(
                zip(
                    TABLE_SCHEMAS["shop_users"],
                    ["1", "Ada", "female", "30", "Elm-OH-1", "2000/01/01"],
                )
            )
        )
        write_text(path, ",".join(row), ",".join(row.values()))
    return column


def test_load_order_files_handles_bom_comments_and_whitespace(spark, tmp_path, events):
    # The malformed lines are synthetic test data.
    lines = [
        "\ufeffOrder;User ",
        "# 1;no",
        " 2 ;Zoë ",
        '3; "Ames; Ada "',
        "4;",
        "",
        "x;bad",
        "5;a;b",
        "6",
    ]
    orders_df = load_order_files(
        spark, write_text(tmp_path / "till.csv", *lines, end="\r\n"), delimiter=";"
    )
    assert_rows_equal(
        orders_df,
        [("till.csv", 2, "Zoë"), ("till.csv", 3, "Ames; Ada"), ("till.csv", 4, None)],
    )
    assert events("order_files_read")[0]["malformed"] == 3
