"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents` and
`benchmark` tables, and preserves its input columns. Nulls and edge cases follow `tallyhouse.llm`,
extra columns pass through regardless of name, and empty input produces empty output.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyhouse import filesystem
from tallyhouse.llm.corpus import WORD_PATTERN, read_corpus
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.queries import SOURCE_WEIGHTS
from tallyhouse.llm.stages import resume_stages, run_stages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.reporting import LOGGER
from tallyhouse.session import build_session
from tallyhouse.sources.tables import table_path


def _wrap_operator_input(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs, nesting the original row in `given` so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("given"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return (
        evaluate_quality(_wrap_operator_input(docs, "lang", "source"))
        .filter("kept")
        .select("given.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of long substrings, update n_chars, and drop documents this leaves blank."""
    is_unchanged = col("n_removed") == 0
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = remove_repeated_bytes(_wrap_operator_input(docs)).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.select(
        when(is_unchanged, col("given")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    flagged_df = find_leaks(
        _wrap_operator_input(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select("given.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights; `copy` numbers each document's rows."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared directory for the next stage.

    If `work_dir` is set, outputs are checkpointed there instead so that a failed run can resume.
    """
    input_paths = [
        filesystem.require_path(spark, table_path(sf_dir, name))
        for name in ("documents", "benchmark")
    ]
    docs = read_corpus(spark, sf_dir)
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return (
        resume_stages(docs, stages, work_dir, input_paths)
        if work_dir
        else run_stages(docs, stages)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the mix")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, so that a rerun resumes",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    run(build_session("corpus_pipeline"), args.tables, args.work).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
