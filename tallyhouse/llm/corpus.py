"""Helpers for reading documents, building document keys and joining results back to the input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tallyhouse import filesystem
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.tables import table_path

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table from a corpus directory."""
    return spark.read.parquet(
        filesystem.require_path(spark, table_path(corpus_dir, name))
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize a text column into an array of words."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(array(value), body)[0]


def doc_key() -> Column:
    """Build the non-null `doc` key, which sorts by id and distinguishes texts that share an id."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    # Match the stored key type exactly, so joins on stored keys avoid a cast and the extra shuffle it causes.
    return struct(doc_id, xxhash64(text_or_empty())).cast(DOC_KEY_TYPE).alias("doc")


def doc_id_from_key(key_col: str) -> Column:
    """Extract the original, possibly null, id from a document key column."""
    return nullif(col(key_col)["id"], lit(NULL_ID_SENTINEL))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return (doc, text) rows with the text encoded as UTF-8 bytes."""
    return docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document text onto `df`, which must be unique on `doc`. Documents are deduplicated first."""
    return keyed_texts(docs).dropDuplicates(["doc"]).join(df, "doc")


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    columns: Mapping[str, Column] | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Left join `docs` with `results`, which must have at most one row per `doc`.

    By default, all non-key columns of `results` are added. Expressions in `columns` can also reference
    the input row through the `row` struct, which is kept nested to avoid column name collisions.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), doc_key() if key is None else key.alias("doc")
    )
    new_cols = dict(
        columns or {name: col(name) for name in results.columns if name != "doc"}
    )
    doc_cols = {
        name: col("row")[name]
        for name in docs.columns
        if name in new_cols or name.lower() not in new_cols
    }
    joined = skew_join(keyed_docs, results, ["doc"], "left")
    return joined.select(
        [value.alias(name) for name, value in (doc_cols | new_cols).items()]
    )
