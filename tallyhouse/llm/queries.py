"""Reports over a corpus directory. Each applies one operator and returns one row per document."""

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm import chat, quality, token_counts
from tallyhouse.llm.corpus import read_corpus, text_or_empty, split_words
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.license_templates import KEY_PHRASES
from tallyhouse.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key license phrase positions and labels, all matched template labels, and the highest score."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    n_words = regexp_count(text_or_empty(), lit(LICENSE_WORD_PATTERN)).cast("bigint")
    scanned = scan_licenses(read_corpus(spark, data_dir).withColumn("n_words", n_words))
    spans = col("licenses")
    phrases = F.filter(spans, lambda span: span["template"] < len(KEY_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["start"]).cast("bigint").alias("first_word"),
        array_max(phrases["start"]).cast("bigint").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    mix_plan = plan_mix(read_corpus(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's log probability under a model trained on an 80% split, selected by hashing the ID."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = train_language_model(docs.filter("not held_out"))
    train_tokens = lit(model.vocabulary.total).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connected components at 85% three-word shingle similarity, and the document kept from each."""
    clustered = find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removal counts and an output digest after dropping all copies of duplicate 200-byte substrings."""
    deduplicated = remove_repeated_bytes(read_corpus(spark, data_dir), keep_first=False)
    n_spans = size("removed").cast("bigint").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removal counts and an output digest after dropping 50-word sequences seen in earlier documents."""
    deduplicated = remove_repeated_phrases(read_corpus(spark, data_dir)).withColumn(
        "kept", split_words(text_or_empty())
    )
    n_words = size("kept") + col("n_removed")
    digest = sha2(array_join("kept", " "), 256)
    return deduplicated.select(
        "doc_id", n_words.alias("n_words"), "n_removed", digest.alias("kept_sha256")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Report word, WordPiece token and unknown word counts. The default vocabulary is in TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return token_counts.count_tokens(read_corpus(spark, data_dir), path).select(
        "doc_id", *token_counts.COUNTS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination by the `benchmark` table, with the matched item IDs and the maximum overlap."""
    scanned = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    items = array_join(sort_array("leaks.item_id").cast("array<string>"), ",").alias(
        "items"
    )
    overlap = coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap")
    return scanned.select("doc_id", "contaminated", items, overlap)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed back from the examples."""
    return reduce(
        DataFrame.union,
        map(_digest_examples, chat.expand_replies_by_length(turns, keep_tails=True)),
    )


def _digest_examples(examples: DataFrame) -> DataFrame:
    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    parsed = examples.withColumn(
        "turns", when(col("is_last"), chat.parse_turns(col("text")))
    )
    example_summaries = parsed.select(
        "conv_id",
        array_size("turns").alias("turns_read"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias("digest"),
        struct("n_turns", chat.extract_trainable_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    trainable_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return example_summaries.groupBy("conv_id").agg(
        F.max("turns_read").cast("bigint").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        length(trainable_text).cast("bigint").alias("loss_chars"),
        sha2(trainable_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality feature counts, the filter result, and the signals outside their thresholds."""
    evaluated = quality.evaluate_quality(read_corpus(spark, data_dir))
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", outliers
    )
