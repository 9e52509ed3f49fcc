"""A merge-on-read Parquet table whose upsert cost scales with load size rather than table size.

Each load is reduced to one row per key and written as a new run in every affected partition. A single
journal entry then commits those runs and marks the load as complete. Readers merge a partition's runs.
Once several runs of similar size accumulate, they are compacted into one, so each row is rewritten a
logarithmic number of times.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse import filesystem
from tallyhouse.schemas import Schema, to_ddl
from tallyhouse.sinks.journal import Journal, Load
from tallyhouse.sinks.partitioning import PARTITION_COLUMN, Partitioning
from tallyhouse.sources.tables import create_empty_df

# Reduces a DataFrame to one row per key. Must be idempotent.
CombineFunction = Callable[[DataFrame], DataFrame]
# Maps each partition to its runs, oldest first, as (run ID, size in bytes). The ID names the directory.
Runs = Mapping[str, Sequence[Sequence[int]]]

MIN_RUNS_PER_COMPACTION = 8
SNAPSHOT_RETENTION = timedelta(hours=1)


class MergedTable:
    """A keyed table stored under `path`.

    The snapshot returned by `read` stays valid for at least `read_time`, because a compacted run's
    directory cannot be reused until then. Runs are stored in `_runs`, which plain Parquet readers ignore.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitioning: Partitioning,
        combine: CombineFunction,
        read_time: timedelta = SNAPSHOT_RETENTION,
    ):
        self.spark = spark
        self.folder = f"{path}/_runs"
        self.schema = schema
        self.partitioning = partitioning
        self.combine = combine
        self.read_time = read_time
        self.journal = Journal(spark, path)

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._live())

    def last_load(self, source: str) -> int | None:
        """Return the number of the last load committed from `source`, if any."""
        return self.journal.latest().get("loads", {}).get(source)

    def has(self, load: Load | None) -> bool:
        """Return whether the load has already been committed."""
        last_committed = self.last_load(load.source) if load else None
        return last_committed is not None and load.number <= last_committed

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default). Key filters are pushed down."""
        selected_runs = self._live(partitions)
        compacted_df = self._scan(
            {name: runs for name, runs in selected_runs.items() if len(runs) == 1}
        )
        unmerged_runs = {
            name: runs for name, runs in selected_runs.items() if len(runs) > 1
        }
        if not unmerged_runs:
            return compacted_df
        columns = [col(name).cast(dtype) for name, dtype in self.schema.items()]
        return compacted_df.union(
            self.combine(self._scan(unmerged_runs)).select(columns)
        )

    def read_days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read a table partitioned by day, between optional inclusive date bounds."""
        start_date, end_date = str(start_date or date.min), str(end_date or date.max)
        return self.read(
            [day for day in self.partitions() if start_date <= day <= end_date]
        )

    def read_runs(self) -> DataFrame:
        """Read the unmerged rows, which may contain duplicate keys. All filters are pushed down."""
        return self._scan(self._live())

    def merge(self, df: DataFrame, load: Load | None = None) -> list[str]:
        """Upsert rows and return their partitions. Pass `load` if merging them is not idempotent."""
        if self.has(load):
            return []
        partitions = self._write(self.combine(df), {}, load)
        to_compact = {
            name: runs
            for name in partitions
            if (runs := _select_runs_to_compact(self._live()[name]))
        }
        if to_compact:
            self._write(self.combine(self._scan(to_compact)), to_compact, None)
        return partitions

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, which must have one row per key."""
        self._write(df, self._live(partitions), None)

    def _live(self, partitions: Collection[str] | None = None) -> Runs:
        active = self.journal.latest().get("runs", {})
        return (
            active
            if partitions is None
            else {name: active[name] for name in partitions if name in active}
        )

    def _run_folder(self, partition: str, run_id: int) -> str:
        return f"{self.folder}/{PARTITION_COLUMN}={partition}/run={run_id}"

    def _scan(self, runs: Runs) -> DataFrame:
        paths = [
            self._run_folder(name, run_id) for name in runs for run_id, _ in runs[name]
        ]
        reader = self.spark.read.schema(to_ddl(self.schema))
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _write(self, df: DataFrame, replaced: Runs, load: Load | None) -> list[str]:
        """Write new runs to unused directories, then swap out the replaced runs in one journal commit."""
        previous = self.journal.latest()
        active = previous.get("runs", {})
        tombstones = [
            entry
            for entry in previous.get("retired", [])
            if entry["until"] > time.time()
        ]
        free_run_ids = _find_free_folders(
            [active, *(entry["runs"] for entry in tombstones)]
        )
        written = self.partitioning.write(
            df, self.schema, self.folder, run=_lookup_by_partition(free_run_ids)
        )

        runs = {
            name: [run for run in active[name] if run not in replaced.get(name, ())]
            for name in active
        }
        for name in written:
            run_id = free_run_ids.get(name, 0)
            runs.setdefault(name, []).append(
                [run_id, filesystem.size(self.spark, self._run_folder(name, run_id))]
            )
        if replaced:
            tombstones.append(
                {
                    "until": time.time() + self.read_time.total_seconds(),
                    "runs": replaced,
                }
            )
        loads = previous.get("loads", {}) | ({load.source: load.number} if load else {})
        remaining = {
            name: partition_runs
            for name, partition_runs in runs.items()
            if partition_runs
        }
        self.journal.append(previous, runs=remaining, retired=tombstones, loads=loads)
        return written


def _select_runs_to_compact(runs: Sequence[Sequence[int]]) -> Sequence[Sequence[int]]:
    """Return the longest suffix of `runs` whose oldest run is no larger than the rest combined.

    Return an empty list if no such suffix has at least MIN_RUNS_PER_COMPACTION runs.
    """
    suffixes = (
        runs[start:] for start in range(len(runs) - MIN_RUNS_PER_COMPACTION + 1)
    )
    return next(
        (
            suffix
            for suffix in suffixes
            if suffix[0][1] <= sum(size for _, size in suffix[1:])
        ),
        [],
    )


def _find_free_folders(runs_in_use: Sequence[Runs]) -> dict[str, int]:
    used_ids = defaultdict(set)
    for runs in runs_in_use:
        for name in runs:
            used_ids[name].update(run_id for run_id, _ in runs[name])
    return {
        name: min(set(range(len(run_ids) + 1)) - run_ids)
        for name, run_ids in used_ids.items()
    }


def _lookup_by_partition(run_ids: Mapping[str, int]) -> Column:
    """Return an expression that maps each row's partition to its run ID, defaulting to 0."""
    partitions = defaultdict(list)
    for name, run_id in run_ids.items():
        partitions[run_id].append(name)
    cases = [
        when(col(PARTITION_COLUMN).isin(partitions[run_id]), run_id)
        for run_id in partitions
        if run_id
    ]
    return coalesce(*cases, lit(0))
