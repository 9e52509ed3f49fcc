"""Run a pipeline of stages over a corpus. Each output is written as Parquet and read by the next stage."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse import filesystem
from tallyhouse.llm.steps import store
from tallyhouse.reporting import report
from tallyhouse.sinks.journal import Journal
from tallyhouse.workspace import new_output_path, scratch_folder, temporary_tables

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(docs: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order and return the final output, the only one retained in the shared directory.

    Each output is about as large as the corpus, so it is deleted as soon as the next one is written.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch_dir:
        for index, stage in enumerate(stages):
            folder = (
                new_output_path(spark, "corpus")
                if index == len(stages) - 1
                else f"{scratch_dir}/{index}"
            )
            docs = _write_stage(docs, stage, folder)
            if index:
                filesystem.remove_owned_directory(spark, f"{scratch_dir}/{index - 1}")
    return docs


def resume_stages(
    docs: DataFrame, stages: Sequence[Stage], work_dir: str, input_paths: Sequence[str]
) -> DataFrame:
    """Run the stages with checkpoints in `work_dir`, skipping completed ones, and return the final output.

    `input_paths` are the paths the stages read. Raises ValueError if `work_dir` was initialized with
    different paths, input sizes or stage names. Nothing in it is ever deleted or overwritten.
    """
    spark = docs.sparkSession
    journal = Journal(spark, work_dir)
    input_sizes = {path: filesystem.size(spark, path) for path in input_paths}
    entry = journal.latest()
    finished = entry.get("finished", [])
    if entry.get("inputs", input_sizes) != input_sizes or any(
        saved[0] != stage[0] for saved, stage in zip(finished, stages)
    ):
        raise ValueError(
            f"{work_dir} holds the results of other inputs or stages; give a new folder"
        )

    for name, folder in finished[: len(stages)]:
        docs = spark.read.parquet(f"{work_dir}/{folder}", recursiveFileLookup=True)
        report("stage_reused", stage=name)
    for name, transform in stages[len(finished) :]:
        folder = f"{name}-{uuid4().hex}"
        docs = _write_stage(docs, (name, transform), f"{work_dir}/{folder}")
        finished = [*finished, [name, folder]]
        journal.append(entry, inputs=input_sizes, finished=finished)
        entry = journal.latest()
    return docs


def _write_stage(docs: DataFrame, stage: Stage, folder: str) -> DataFrame:
    name, transform = stage
    with temporary_tables(docs.sparkSession):
        output_df = store(transform(docs), folder)
    report("stage_written", stage=name, rows=output_df.count())
    return output_df
