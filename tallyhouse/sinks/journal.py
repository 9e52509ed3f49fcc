"""A durable commit log of write metadata, stored alongside the data."""

import json
from contextlib import suppress
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id

from tallyhouse import filesystem

# `monotonically_increasing_id` reserves this many IDs per partition.
_IDS_PER_PARTITION = 2**33


class Load(NamedTuple):
    """Identifies a batch of rows. A source numbers its loads in increasing order and replays them unchanged."""

    source: str
    number: int

    @property
    def label(self) -> str:
        """The load identifier used in directory names."""
        return f"{self.source}-{self.number}"


class Journal:
    """Numbered JSON entries under `<folder>/_journal`. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/_journal"
        self._newest: dict = {}

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict. A long-running writer lists the directory only once."""
        if not self._newest or filesystem.exists(
            self.spark, self._path_after(self._newest)
        ):
            if file_name := filesystem.get_last_name(
                self.spark, f"{self.folder}/*.json"
            ):
                self._newest = json.loads(
                    filesystem.read_small_file(self.spark, f"{self.folder}/{file_name}")
                )
        return self._newest

    def append(self, previous: dict, **updates: object) -> None:
        """Commit the entry after `previous`. Fails if another writer has already committed it."""
        entry = {**previous, **updates, "entry": previous.get("entry", 0) + 1}
        filesystem.create_small_file(
            self.spark, self._path_after(previous), json.dumps(entry)
        )
        self._newest = entry

    def new_ids(self, df: DataFrame) -> Column:
        """Return an expression that assigns each row a positive ID above all previously allocated IDs.

        Allocates exactly one ID per row without shuffling the rows. Partitioning and row order must be
        deterministic, as they are in a micro-batch, so that a retried task assigns the same IDs.
        """
        row_counts = dict(
            df.select(spark_partition_id().alias("part"))
            .groupBy("part")
            .count()
            .collect()
        )
        offsets = [
            0,
            *accumulate(
                row_counts.get(part, 0)
                for part in range(max(row_counts, default=0) + 1)
            ),
        ]
        while True:
            previous = self.latest()
            first_id = previous.get("next_id", 1)
            # Several streams may allocate IDs from the same journal, so retry on a write conflict.
            with suppress(FileExistsError):
                self.append(previous, next_id=first_id + offsets[-1])
                row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
                return lit(offsets)[spark_partition_id()] + row_index + first_id

    def _path_after(self, entry: dict) -> str:
        return f"{self.folder}/{entry.get('entry', 0) + 1:012}.json"
