"""An append-only Parquet table."""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import filesystem
from tallyhouse.operators.joins import null_safe_anti_join
from tallyhouse.schemas import Schema, to_ddl
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.partitioning import PARTITION_COLUMN, Partitioning, unpartitioned
from tallyhouse.sources.tables import create_empty_df


class LogTable:
    """A table stored under `<path>/part=<partition>/load=<load>`, created on the first append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning or unpartitioned()

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return [
            name.partition("=")[2]
            for name in filesystem.names(self.spark, self._folder("*"))
        ]

    def read(
        self, partitions: Collection[str] | None = None, without: Load | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally excluding one load."""
        selected = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        if not selected:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            to_ddl({**self.schema, PARTITION_COLUMN: "string", "load": "string"})
        )
        df = reader.option("basePath", self.path).parquet(*map(self._folder, selected))
        if without:
            df = df.filter(col("load") != without.label)
        return df.select(*self.schema)

    def read_around(self, df: DataFrame, without: Load | None = None) -> DataFrame:
        """Read the stored rows whose partitioning column is within its min/max range in `df`."""
        column = self.partitioning.column
        if column is None or not self.partitions():
            return self.read(without=without)
        bound_exprs = [agg_func(column).cast("string") for agg_func in (F.min, F.max)]
        partitions, *bounds = df.agg(self.partitioning.names(), *bound_exprs).first()
        lower, upper = (lit(bound).cast(self.schema[column]) for bound in bounds)
        return self.read(partitions, without).filter(col(column).between(lower, upper))

    def append(self, df: DataFrame, load: Load | None = None) -> list[str]:
        """Append rows and return their partition names.

        A retried load writes only the partitions that the previous attempt did not commit. No file is
        written twice, so a stream reading this table sees each row exactly once.
        """
        label = load.label if load else uuid4().hex
        committed_dirs = (
            filesystem.list_parent_names(
                self.spark, f"{self._folder('*')}/load={label}"
            )
            if load
            else []
        )
        committed = [name.partition("=")[2] for name in committed_dirs]
        pending_df = (
            df.filter(~self.partitioning.value.cast("string").isin(committed))
            if committed
            else df
        )
        return sorted(
            committed
            + self.partitioning.write(
                pending_df, self.schema, self.path, load=lit(label)
            )
        )

    def append_absent(
        self, df: DataFrame, keys: Sequence[str], may_repeat: bool = True
    ) -> None:
        """Deduplicate and append rows with new keys. Rows that share a key must be exact duplicates.

        Key comparison is null-safe. The operation is idempotent, even after a failure. Set
        `may_repeat=False` to avoid a shuffle when the input is known to have no duplicates.
        """
        unique_df = df.select(*self.schema).distinct() if may_repeat else df
        self.append(null_safe_anti_join(unique_df, self.read_around(df), keys))

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={partition}"
