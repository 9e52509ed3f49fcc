"""Helpers for storing intermediate results and increasing job parallelism.

Data that must survive executor loss is written to the shared directory configured in
`spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import filesystem

Result = TypeVar("Result")

_MAX_REPARTITION_FACTOR = 8
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, used by jobs as their default output path."""
    return f"{shared_folder(spark)}/tallyhouse/{name}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables and delete it on exit."""
    folder = new_output_path(spark, "scratch")
    try:
        yield folder
    finally:
        filesystem.remove_owned_directory(spark, folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the context without an explicit `folder`.

    An operator's result may depend on these tables, so only the caller that writes it can clean them up.
    """
    with scratch_folder(spark) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving its partitioning and ordering."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory or a scratch directory and read it back.

    Unlike a checkpoint, the table has accurate size statistics, so downstream joins are not planned
    from estimates that grow with every iteration of a loop.
    """
    spark = rows.sparkSession
    folder = folder or _temporary_folder.get()
    path = f"{folder}/step-{uuid4().hex}" if folder else new_output_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to parallelize work that costs far more than the shuffle.

    A scan with more partitions than cores is returned unchanged.
    """
    partitions = rows.rdd.getNumPartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(partitions * _MAX_REPARTITION_FACTOR, cores))
        if 0 < partitions <= cores
        else rows
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
