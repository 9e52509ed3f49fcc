"""Table partitioning schemes that let a load read and rewrite only the partitions it affects."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod, sort_array

from tallyhouse.schemas import Schema

PARTITION_COLUMN = "part"
IDS_PER_RANGE = 2**20
MAX_RANGES = 4096
# Each partition is written by up to this many tasks. Spark adds more for large partitions.
_WRITERS_PER_PARTITION = 8


def _collect_partition_names(partition_expr: Column) -> Column:
    return sort_array(collect_set(partition_expr)).cast("array<string>").alias("names")


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Shuffle each partition's rows to a few tasks to avoid writing many small files."""
    # Sums of doubles can differ between task retries, so exclude doubles from the shuffle key.
    hash_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    salt = pmod(F.hash(*hash_columns), lit(_WRITERS_PER_PARTITION))
    return (
        df.withColumn("_writer", salt)
        .hint("rebalance", PARTITION_COLUMN, "_writer")
        .drop("_writer")
    )


class Partitioning(NamedTuple):
    """A partition expression, `value`, derived from a single non-null `column`.

    The partition count is bounded by the date range or by MAX_RANGES, so the names are safe to list.
    Sorting files by a `sorted_by` column lets lookups on that column skip most Parquet pages.
    """

    column: str | None
    value: Column
    sorted_by: tuple[str, ...] = ()

    def names(self) -> Column:
        """Return an aggregate expression that collects the distinct partition names."""
        return _collect_partition_names(self.value)

    def names_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in `df`."""
        return df.agg(self.names()).first()["names"]

    def write(
        self, df: DataFrame, schema: Schema, path: str, **subpartitions: Column
    ) -> list[str]:
        """Write `df` to `<path>/part=<name>/<subpartition>=<value>` and return the partitions written.

        Only subpartitions that receive rows are overwritten. Their values may reference PARTITION_COLUMN.
        """
        columns = [col(name).cast(dtype) for name, dtype in schema.items()]
        output_df = df.select(*columns, self.value.alias(PARTITION_COLUMN))
        observation = Observation()
        (
            (_repartition_for_write(output_df) if self.column else output_df)
            .withColumns(subpartitions)
            .sortWithinPartitions(PARTITION_COLUMN, *subpartitions, *self.sorted_by)
            .observe(observation, _collect_partition_names(col(PARTITION_COLUMN)))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                path, mode="overwrite", partitionBy=[PARTITION_COLUMN, *subpartitions]
            )
        )
        return list(observation.get["names"])


def unpartitioned() -> Partitioning:
    """Use a single partition, for tables that are always read in full."""
    return Partitioning(None, lit(0))


def by_day(column: str, sorted_by: tuple[str, ...] = ()) -> Partitioning:
    """Partition by day (YYYY-MM-DD) on a date or timestamp column."""
    return Partitioning(column, col(column).cast("date"), sorted_by)


def by_id_range(column: str) -> Partitioning:
    """Partition by ranges of sequential IDs, so that partitions are added as the table grows."""
    id_range = call_function("div", col(column), lit(IDS_PER_RANGE))
    return Partitioning(column, pmod(id_range, lit(MAX_RANGES)))
