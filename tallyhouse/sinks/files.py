"""File sinks that write to `<folder>/<name>`.

Each writer overwrites any existing output with that name, leaves the rest of the folder unchanged,
and returns the output path.
"""

from pyspark.sql import DataFrame

# Multiline CSV is not splittable, so keep each file small enough for a single task.
CSV_ROWS_PER_FILE = 250_000


def write_csv(rows: DataFrame, folder: str, name: str, delimiter: str = ",") -> str:
    """Write CSV files with a header, preserving whitespace in values."""
    return _replace(
        rows,
        f"{folder}/{name}",
        "csv",
        sep=delimiter,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    )


def write_lines(lines_df: DataFrame, folder: str, name: str) -> str:
    """Write the `line` column as text files."""
    return _replace(lines_df.select("line"), f"{folder}/{name}", "text")


def write_json(rows: DataFrame, folder: str, name: str) -> str:
    """Write rows as JSON Lines, including null fields."""
    return _replace(rows, f"{folder}/{name}", "json", ignoreNullFields=False)


def write_parquet(rows: DataFrame, folder: str, name: str) -> str:
    """Write a Parquet table."""
    return _replace(rows, f"{folder}/{name}", "parquet")


def quarantine(rows: DataFrame, folder: str, name: str) -> str:
    """Write rejected rows to the Parquet table `<folder>/quarantine/<name>`."""
    return write_parquet(rows, folder, f"quarantine/{name}")


def _replace(
    rows: DataFrame, path: str, file_format: str, **options: str | int | bool
) -> str:
    rows.write.save(path, file_format, mode="overwrite", **options)
    return path
