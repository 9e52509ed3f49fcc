"""Quality filters with thresholds per language and source, using only Spark SQL functions.

Typical values for code or German are outliers for English prose, so no signal has a global cutoff. Each
task builds quantile sketches of the signals (Greenwald-Khanna summaries), the sketches are merged by
language and source, and documents are joined with their group's interquartile range (IQR) thresholds.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bitwise_not,
    coalesce,
    col,
    get,
    grouping_id,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    doc_key,
    let,
    text_or_empty,
    join_doc_results,
    split_words,
)
from tallyhouse.llm.steps import store
from tallyhouse.operators.joins import skew_join

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


class QualitySignal(NamedTuple):
    """A ratio of two counts (`part` / `whole`), with a fixed tolerance below and above the quartiles.

    The slack prevents a low-variance group from rejecting documents over tiny deviations.
    A slack of None disables the threshold on that side.
    """

    part: str
    whole: str
    slack_below: float | None
    slack_above: float | None


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 1.0, 1.5),
    "symbols": QualitySignal("n_symbols", "n_words", None, 0.15),
    "non_letters": QualitySignal("n_non_letters", "word_chars", None, 0.3),
    "capitals": QualitySignal("n_capitals", "word_chars", None, 0.3),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", None, 0.4),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", None, 0.18),
}


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Add COUNT_COLUMNS, base_failed, outliers and kept to `docs`, which must also have `lang` and `source`.

    `base_failed` flags texts that are too short or too repetitive regardless of group, including null and
    empty ones; they are excluded from threshold fitting. `outliers` lists the signals outside the
    inclusive bounds from `fit_thresholds`. A null language or source is treated as a regular group.
    """
    join_key = struct(doc_key(), "lang", "source")
    texts = docs.select(
        join_key.alias("doc"), "lang", "source", text_or_empty().alias("text")
    )
    counts = store(_count_features(texts).distinct())
    thresholds = store(fit_thresholds(counts, signals, iqr_multiplier, min_documents))

    keyed_counts = counts.withColumn("group", struct("lang", "source"))
    outlier_exprs = [
        when(
            (_ratio(signal) < col(name)["low"]) | (_ratio(signal) > col(name)["high"]),
            name,
        )
        for name, signal in signals.items()
    ]
    results = skew_join(keyed_counts, thresholds, ["group"], "left").select(
        "doc",
        *COUNT_COLUMNS,
        "base_failed",
        array_compact(array(*outlier_exprs)).alias("outliers")
    )
    passes_filters = ~col("base_failed") & (size("outliers") == 0)
    return join_doc_results(
        docs, results.withColumn("kept", passes_filters), key=join_key
    )


def fit_thresholds(
    counts: DataFrame,
    signals: Mapping[str, QualitySignal],
    iqr_multiplier: float,
    min_documents: int,
) -> DataFrame:
    """Return one row per `group` of language and source, with a (low, high) struct for each signal.

    Each threshold is `iqr_multiplier` IQRs, plus the slack, outside the quartiles. A group smaller than
    `min_documents` falls back to its language's quartiles, or the corpus's if the language is also too small.
    """
    quartiles = [
        percentile_approx(_ratio(signal), [0.25, 0.75]).alias(name)
        for name, signal in signals.items()
    ]
    rollup_stats = store(
        counts.filter(~col("base_failed"))
        .rollup("lang", "source")
        .agg(
            grouping_id().alias("level"),
            F.count("*").alias("size"),
            struct(*quartiles).alias("own"),
        )
    )
    reliable_quartiles = when(col("size") >= min_documents, col("own"))
    language_key = struct("lang").alias("language")
    group_stats = rollup_stats.filter("level = 0").select(
        struct("lang", "source").alias("group"),
        language_key,
        reliable_quartiles.alias("of_group"),
    )
    language_stats = rollup_stats.filter("level = 1").select(
        language_key, reliable_quartiles.alias("of_language")
    )
    resolved_quartiles = coalesce(
        "of_group",
        "of_language",
        rollup_stats.filter("level = 3").select("own").scalar(),
    )
    bounds = [
        _iqr_bounds(col("chosen")[name], signal, iqr_multiplier).alias(name)
        for name, signal in signals.items()
    ]
    return (
        skew_join(group_stats, language_stats, ["language"])
        .withColumn("chosen", resolved_quartiles)
        .select("group", *bounds)
    )


def _ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.part, signal.whole)


def _iqr_bounds(
    quartiles: Column, signal: QualitySignal, iqr_multiplier: float
) -> Column:
    margin = iqr_multiplier * (quartiles[1] - quartiles[0])
    return struct(
        (quartiles[0] - margin - lit(signal.slack_below)).alias("low"),
        (quartiles[1] + margin + lit(signal.slack_above)).alias("high"),
    )


def _count_features(texts: DataFrame) -> DataFrame:
    """Replace each text with its feature counts. All work is done per row, so no words are shuffled."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_cols = {
        "words": split_words(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        texts.withColumns(split_cols)
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .drop("text", *split_cols)
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once, comparing windows by 64-bit hash."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)

    def hash_windows(word_hashes: Column) -> Column:
        def hash_window(first_hash: Column, pos: Column) -> Column:
            return xxhash64(
                first_hash,
                *[word_hashes[pos + offset] for offset in range(1, REPEAT_WINDOW)]
            )

        return transform(F.slice(word_hashes, 1, n_windows), hash_window)

    def count_repeats(window_hashes: Column) -> Column:
        n_covered = let(_find_repeat_starts(window_hashes), _count_covered_words)
        return when(
            size(array_distinct(window_hashes)) < n_windows, n_covered
        ).otherwise(0)

    window_hashes = let(transform(words, lambda word: xxhash64(word)), hash_windows)
    return when(n_windows > 1, let(window_hashes, count_repeats)).otherwise(0)


def _find_repeat_starts(window_hashes: Column) -> Column:
    """Return the sorted start positions of duplicate windows.

    Spark sorts integers much faster than structs, so each position is packed into the low bits of its hash.
    """

    def argsort_by_hash(position_mask: Column) -> Column:
        hash_mask = bitwise_not(position_mask)
        packed_keys = transform(
            window_hashes, lambda value, pos: value.bitwiseAND(hash_mask).bitwiseOR(pos)
        )
        return transform(
            sort_array(packed_keys),
            lambda key: key.bitwiseAND(position_mask).cast("int"),
        )

    def select_duplicates(positions: Column) -> Column:
        def is_duplicate(pos: Column, rank: Column) -> Column:
            prev_hash, next_hash = (
                window_hashes[get(positions, rank + step)] for step in (-1, 1)
            )
            return (window_hashes[pos] == prev_hash) | (window_hashes[pos] == next_hash)

        return sort_array(F.filter(positions, is_duplicate))

    position_mask = F.pow(2, length(F.bin(size(window_hashes)))).cast("bigint") - 1
    return let(let(position_mask, argsort_by_hash), select_duplicates)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
