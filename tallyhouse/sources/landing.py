"""Streaming source for the landing directory, where producers upload text files to per-feed subdirectories."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import filesystem
from tallyhouse.sources.files import source_file_name
from tallyhouse.sources.tables import to_glob_pattern, create_file_stream_reader


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    feeds: Iterable[str],
    files_per_batch: int | None = None,
    line_sep: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream (feed, file_name, line) rows from the files under `<landing_dir>/<feed>/`.

    A feed's directory does not need to exist yet. Producers upload under a name that starts with a dot
    or an underscore and rename the file once it is complete. Unless `line_sep` is set, both Unix and
    Windows line endings are recognized.

    If `archive_dir` is set, Spark moves the files of completed batches there, preserving their full paths,
    so each trigger lists only new files. It must be outside the landing directory.
    """
    filesystem.require_path(spark, landing_dir)

    def read_feed(feed: str) -> DataFrame:
        reader = create_file_stream_reader(spark, files_per_batch)
        if archive_dir:
            reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
        lines_df = reader.text(
            to_glob_pattern(f"{landing_dir}/{feed}"),
            lineSep=line_sep,
            recursiveFileLookup=True,
        )
        return lines_df.select(
            lit(feed).alias("feed"),
            source_file_name().alias("file_name"),
            col("value").alias("line"),
        )

    return reduce(DataFrame.unionByName, map(read_feed, feeds))
