"""Builders for small test inputs. All names, numbers and addresses in the tests are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyhouse.schemas import TABLE_SCHEMAS, to_ddl

# Columns that are never null in the source data.
REQUIRED_COLUMNS = {
    "topic_messages": {"topic", "partition_no", "msg_offset", "broker_ts"},
    "landing_lines": set(TABLE_SCHEMAS["landing_lines"]),
    "forex_raw": set(TABLE_SCHEMAS["forex_raw"]) - {"ingested_at"},
    "crm_changes": {"lsn", "source_table", "row_key", "op", "ts_ms"},
    "shop_users": {"user_id"},
    "shop_orders": {"order_no"},
    "shop_stores": {"store_id"},
    "expenses": {"expense_id"},
    "payment_requests": {"request_id", "expense_id", "is_paid"},
    "payments": {"request_id"},
    "documents": {"doc_id"},
}
TABLES_WITH_UNIQUE_ROWS = {
    "landing_lines",
    "forex_raw",
    "expenses",
    "payment_requests",
    "documents",
}


def at(minutes: float = 0, day: int = 1, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from midnight on `day` of January 2024."""
    return datetime(2024, 1, day) + timedelta(minutes=minutes, **timedelta_kwargs)


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_raw_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame with the schema of a raw table."""
    return create_df(spark, rows, to_ddl(TABLE_SCHEMAS[table]))


class RawTables:
    """A directory of raw tables that tests append to one file at a time."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    def add(self, table: str, rows: Iterable[Sequence | dict]) -> str:
        """Append a file with a later mtime than the table's existing files and return the root directory."""
        folder = Path(self.path, f"{table}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        existing_files = sorted(folder.glob("*.parquet"))
        temp_file = folder / ".draft"
        target_file = folder / f"{len(existing_files):03}.parquet"
        pq.write_table(_to_arrow_table(rows, to_ddl(TABLE_SCHEMAS[table])), temp_file)
        if existing_files:
            mtime = max(
                temp_file.stat().st_mtime, existing_files[-1].stat().st_mtime + 1
            )
            os.utime(temp_file, (mtime, mtime))
        temp_file.rename(target_file)
        return self.path


def make_dirty_rows(sample_dir: str, table: str) -> list[dict]:
    """Return a sample table's rows shuffled, with nulls and duplicates injected where the source allows them."""
    required_columns = REQUIRED_COLUMNS.get(table, set())
    rows = pq.read_table(
        f"{sample_dir}/{table}.parquet", columns=list(TABLE_SCHEMAS[table])
    ).to_pylist()
    for row in rows:
        # Seed from the row content so duplicate messages and change records stay identical.
        rng = random.Random(repr(row))
        row.update(
            {
                name: None
                for name in row
                if name not in required_columns and rng.random() < 0.03
            }
        )
    rng = random.Random(table)
    if table not in TABLES_WITH_UNIQUE_ROWS:
        rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def write_text(path: Path, *lines: str, end: str = "\n") -> str:
    """Atomically write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_file = path.with_name(".draft")
    temp_file.write_bytes("".join(line + end for line in lines).encode())
    temp_file.rename(path)
    return str(path)


def read_text(folder: Path | str) -> list[str]:
    """Return the sorted lines of the Spark part files in a directory."""
    return sorted(
        line
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    )


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the Parquet part files under a directory. Each write produces new file names."""
    return set(Path(folder).rglob("part-*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)
