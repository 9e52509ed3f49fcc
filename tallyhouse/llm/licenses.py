"""License text detection using n-gram matching and diagonal voting.

Document word n-grams are joined by hash to an index of template n-grams. Each match votes for a
diagonal: its position in the document minus its position in the template. An exact copy puts all of
its votes on one diagonal, while inserted or deleted words shift later votes to a nearby diagonal.
Only matching n-grams are shuffled.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import doc_key, text_or_empty, join_doc_results, split_words
from tallyhouse.llm.license_templates import TEMPLATES, Template

# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
LICENSE_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Limits the size of the broadcast index, which has at most one row per template word.
MAX_TEMPLATE_WORDS = 500_000

_TEMPLATE_COLUMNS = ("template", "label", "template_words", "gram_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_shift: int = 5,
    min_score: float = 0.7,
    min_words: int = 10,
) -> DataFrame:
    """Add a `licenses` column of (start, end, template, label, score) spans, sorted by position.

    Spans use zero-based, end-exclusive word offsets, and `template` is an index into `templates`. The
    score is the number of words matching the template in order, divided by the template length or the
    span length, whichever is greater. Exact matches are always included. Approximate matches must reach
    `min_score` and `min_words` matching words, and tolerate insertions or deletions of up to `max_shift`
    words each. Spans from different templates may overlap. Null or empty text yields an empty array.
    """
    template_index, ngram_sizes = _build_template_index(
        docs.sparkSession, templates, gram_words
    )
    matches = _rolling_ngrams(docs, ngram_sizes).join(
        broadcast(template_index), "gram_hash"
    )
    bands = _merge_diagonals(_collect_diagonal_votes(matches), max_shift)

    chain = col("chain")
    score = try_divide(
        chain["words"], greatest("template_words", chain["end"] - chain["start"])
    )
    span = struct("chain.start", "chain.end", "template", "label", score.alias("score"))
    spans = (
        bands.withColumn("chain", _verify_and_chain_votes(col("votes")))
        .filter((score == 1) | ((score >= min_score) & (chain["words"] >= min_words)))
        .groupBy("doc")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    return join_doc_results(docs, spans, {"licenses": coalesce("spans", array())})


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the template n-gram index and its distinct n-gram sizes.

    A template shorter than `ngram_size` words is indexed as a single n-gram.
    """
    template_tokens = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        for _, text in templates
    ]
    if (
        not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates of at least one word each and {MAX_TEMPLATE_WORDS} words in all"
        )
    ngram_sizes = [min(ngram_size, len(words)) for words in template_tokens]
    rows = [
        (
            template_id,
            template.label,
            len(words),
            size,
            pos,
            b" ".join(words[pos : pos + size]).decode(),
        )
        for template_id, (template, words, size) in enumerate(
            zip(templates, template_tokens, ngram_sizes)
        )
        for pos in range(len(words) - size + 1)
    ]
    schema = "template int, label string, template_words int, gram_words int, place int, expected string"
    ngrams = spark.createDataFrame(rows, schema)
    words = [get(split("expected", " "), pos) for pos in range(ngram_size)]
    return ngrams.withColumn("gram_hash", xxhash64(*words)), sorted(set(ngram_sizes))


def _rolling_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return a (doc, at, gram, gram_hash) row for each word position and n-gram size."""
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_docs = docs.select(
        doc_key(), split_words(lowercase_text, LICENSE_WORD_PATTERN).alias("words")
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"w{shift}")
        for shift in range(max(ngram_sizes))
    ]
    ngrams = tokenized_docs.select(
        "doc", posexplode(arrays_zip(*shifted)).alias("at", "gram")
    )
    words = [col("gram")[f"w{shift}"] for shift in range(max(ngram_sizes))]
    hashes = array(*[xxhash64(*words[:size]) for size in ngram_sizes])
    return ngrams.select("*", explode(hashes).alias("gram_hash"))


def _collect_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Collect votes per document, template and diagonal, with at most one vote per template n-gram."""
    ngram_text = concat_ws(" ", F.slice(array("gram.*"), 1, col("gram_words")))
    vote = struct("at", "place", (ngram_text == col("expected")).alias("same_words"))
    diagonal = (col("at") - col("place")).alias("diagonal")
    return matches.groupBy("doc", *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands. A diagonal that matches the whole template gets its own band."""
    is_full = F.size("votes") == col("template_words") - col("gram_words") + 1
    diagonal_window = Window.partitionBy("doc", "template", "is_full").orderBy(
        "diagonal"
    )
    is_near = col("diagonal") - lag("diagonal").over(diagonal_window) <= max_shift
    return (
        diagonals.withColumn("is_full", is_full)
        .withColumn("opens", when(is_near & ~col("is_full"), 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy("doc", *_TEMPLATE_COLUMNS, "is_full", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_and_chain_votes(votes: Column) -> Column:
    """Chain the votes that advance in both the document and the template, skipping hash collisions."""

    def extend_chain(chain: Column, vote: Column) -> Column:
        ngram_size = col("gram_words")
        end = vote["at"] + ngram_size
        template_end = vote["place"] + ngram_size
        added_words = least(
            ngram_size, end - chain["end"], template_end - chain["reached"]
        )
        extended = _build_chain_state(
            coalesce(chain["start"], vote["at"]),
            end,
            template_end,
            chain["words"] + added_words,
        )
        return when(vote["same_words"] & (added_words > 0), extended).otherwise(chain)

    return aggregate(
        votes,
        _build_chain_state(lit(None).cast("int"), lit(0), lit(0), lit(0)),
        extend_chain,
    )


def _build_chain_state(
    start: Column, end: Column, template_end: Column, matched_words: Column
) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        template_end.alias("reached"),
        matched_words.alias("words"),
    )
