"""Materialize intermediate tables in the shared directory to survive executor loss and truncate lineage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.workspace import materialize, scratch_folder

# Evaluates a DataFrame once and returns it as a stored table.
Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Shuffle files are never read after a step is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as a table and clean up the resulting shuffle files."""
    conf = rows.sparkSession.conf
    unset_keys = [key for key in _STEP_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STEP_SETTINGS[key])
        return materialize(rows, folder)
    finally:
        for key in unset_keys:
            conf.unset(key)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `store` function whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield partial(store, folder=folder)
