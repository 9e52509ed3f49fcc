"""Start and stop streaming queries.

Most jobs must count arbitrarily late records, so a state store could never evict anything.
Instead, they keep state in day-partitioned tables and merge each micro-batch into the affected
partitions. A job's checkpoint is stored next to its tables; a stopped job resumes from it.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import filesystem
from tallyhouse.functions.times import format_interval
from tallyhouse.reporting import report
from tallyhouse.sinks.journal import Load
from tallyhouse.workspace import new_output_path

# Writes a micro-batch. After a failure Spark replays the last batch as the same load, so
# handlers must be idempotent.
BatchHandler = Callable[[DataFrame, Load], object]

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available input and then returns.

    With an `interval`, it polls for input at that interval until `stop` is set. `batch_size`
    caps the number of files per batch, or the number of messages for a Kafka source.
    """

    batch_size: int | None = None
    interval: timedelta | None = None
    stop: Event | None = None


AVAILABLE_NOW = Pace()


class Stage:
    """A single streaming query. Its name isolates its state from other stages in the same `out`."""

    def __init__(self, spark: SparkSession, name: str, out: str | None):
        self.spark = spark
        self.name = name
        self.out = out or new_output_path(spark, name)
        self.state = f"{self.out}/_streams/{name}"

    def writer(self, stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        """Build a writer for `run_stages` that passes each micro-batch to `handler`."""
        checkpoint_path = f"{self.state}/checkpoint"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                filesystem.read_small_file(self.spark, f"{checkpoint_path}/metadata")
            )["id"]
            handler(batch, Load(query_id, batch_id))
            report("batch_stored", stage=self.name, batch=batch_id)

        return stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )

    def run(self, stream: DataFrame, handler: BatchHandler, pace: Pace) -> None:
        """Run this stage on its own."""
        run_stages([self.writer(stream, handler)], pace)

    def run_and_settle(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        on_caught_up: Callable[[], None],
        pace: Pace,
    ) -> None:
        """Run this stage, calling `on_caught_up` each time all available input has been processed."""
        stop = pace.stop or Event()
        while True:
            is_last_run = pace.interval is None or stop.is_set()
            self.run(stream, handler, AVAILABLE_NOW)
            on_caught_up()
            if is_last_run:
                return
            stop.wait(pace.interval.total_seconds())


def run_stages(writers: Sequence[DataStreamWriter], pace: Pace) -> None:
    """Run stages that may depend on each other, listed upstream first.

    Each stage drains its input before this returns, so a shutdown leaves no data pending between stages.
    """
    if pace.interval is not None:
        _run_until_stopped(writers, pace.interval, pace.stop or Event())
    for writer in writers:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _run_until_stopped(
    writers: Sequence[DataStreamWriter], interval: timedelta, stop: Event
) -> None:
    queries = []
    try:
        for writer in writers:
            queries.append(
                writer.trigger(processingTime=format_interval(interval)).start()
            )
        while all(query.isActive for query in queries) and not stop.is_set():
            stop.wait(_POLL_SECONDS)
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            query.stop()
