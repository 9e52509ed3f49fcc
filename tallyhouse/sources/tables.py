"""Readers for raw tables, each a Parquet file or directory at `<tables>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from tallyhouse import filesystem
from tallyhouse.schemas import TABLE_SCHEMAS, Schema, to_ddl

# Maximum input size per micro-batch when a stream processes a backlog.
BYTES_PER_BATCH = 256 * 2**30


def table_path(tables: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(tables).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    path = filesystem.require_path(spark, table_path(tables, name))
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(path)
        .select(*TABLE_SCHEMAS[name])
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    columns = [lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(0).select(columns).limit(0)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by file count if given, otherwise by size."""
    # By default, Spark ignores new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def to_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches only this path.

    A streaming source requires a plain path to be an existing directory, whereas a glob can also match
    a single file or a directory that is created later.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def stream_table(
    spark: SparkSession, tables: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a stream. Files added later are processed in new micro-batches."""
    path = filesystem.require_path(spark, table_path(tables, name))
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(TABLE_SCHEMAS[name])
    )
    stream_df = reader.parquet(
        path if filesystem.is_directory(spark, path) else to_glob_pattern(path)
    )
    return stream_df.select(*TABLE_SCHEMAS[name])
