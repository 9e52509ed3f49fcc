"""Convert chat turns to training examples by prefix-target expansion, using only Spark SQL functions.

Each turn is serialized as `<|im_start|>role\\ntext<|im_end|>\\n`. Text is escaped by adding a backslash
between `<` and `|`, which prevents special token injection and leaves all other text unchanged.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tallyhouse.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_CHUNK = 256


def escape(text: Column) -> Column:
    """Escape sequences that could be mistaken for special tokens."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape` to recover the original text."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def expand_replies(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_tails: bool = False,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build one example per reply from (conv_id, turn, role, text) rows, including all preceding turns.

    Returns (conv_id, n_turns, is_last, text, loss_start, loss_end). The loss mask is the zero-based
    code point range [loss_start, loss_end), which covers only the example's final reply. With
    `keep_tails`, a conversation that does not end in a reply gets a final example with an empty mask,
    so that no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null conv_id form one conversation,
    and other columns are ignored. Each example is a single value, so its conversation must fit in a row;
    examples are generated one at a time and never shuffled. Empty input produces no examples.

    Output size is quadratic in conversation length, so long conversations are distributed across
    tasks in chunks of `stretch_turns` turns. The chunk size does not affect the result.
    """
    return reduce(
        DataFrame.union,
        expand_replies_by_length(turns_df, target_role, keep_tails, stretch_turns),
    )


def expand_replies_by_length(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_tails: bool = False,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> list[DataFrame]:
    """Return `expand_replies` rows separately for single-chunk and, if any, multi-chunk conversations.

    The first DataFrame is still partitioned by conv_id, so grouping it by conversation needs no shuffle.
    """
    if stretch_turns < 1:
        raise ValueError("a stretch has at least one turn")
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    is_short = size("turns") <= stretch_turns
    chunk_dfs = [_chunk_conversations(conversations_df.filter(is_short), stretch_turns)]
    if (
        not turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > stretch_turns)
        .isEmpty()
    ):
        # Chunks are much smaller than their examples, so the partition count must not depend on input size.
        num_partitions = turns_df.sparkSession.sparkContext.defaultParallelism
        long_chunks_df = _chunk_conversations(
            conversations_df.filter(~is_short), stretch_turns
        )
        chunk_dfs.append(
            long_chunks_df.repartition(num_partitions, "conv_id", "skipped")
        )
    return [
        _build_examples(chunks_df, target_role, keep_tails, stretch_turns)
        for chunks_df in chunk_dfs
    ]


def parse_turns(text: Column) -> Column:
    """Parse a serialized example back into an array of (role, text) structs."""

    def parse_turn(serialized: Column) -> Column:
        header = substring_index(serialized, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            unescape(substr(serialized, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _chunk_conversations(conversations_df: DataFrame, chunk_size: int) -> DataFrame:
    """Return one row per chunk with all turns up to its end, its start offset and the total turn count."""
    n_turns = size("turns")
    chunks_df = conversations_df.withColumn(
        "skipped", explode(sequence(lit(0), n_turns - 1, lit(chunk_size)))
    )
    return chunks_df.withColumns(
        {"length": n_turns, "turns": F.slice("turns", 1, col("skipped") + chunk_size)}
    )


def _build_examples(
    chunks_df: DataFrame, target_role: str, keep_tails: bool, stretch_turns: int
) -> DataFrame:
    chunk_turns = F.slice("turns", col("skipped") + 1, stretch_turns)
    exploded_df = chunks_df.withColumn(
        "written", transform("turns", _format_turn)
    ).select(
        "conv_id",
        "length",
        "skipped",
        "written",
        posexplode(chunk_turns).alias("place", "turn"),
    )
    n_turns = col("skipped") + col("place") + 1
    is_reply = col("turn.role") == target_role
    is_last = n_turns == col("length")
    examples_df = exploded_df.filter(is_reply | (is_last & lit(keep_tails))).select(
        "conv_id",
        n_turns.cast("bigint").alias("n_turns"),
        is_last.alias("is_last"),
        concat_ws("", F.slice("written", 1, n_turns)).alias("text"),
        when(is_reply, length(escape(col("turn.text"))))
        .otherwise(0)
        .alias("reply_chars"),
    )
    with_loss_end_df = examples_df.withColumn(
        "loss_end", (length("text") - len(TURN_END)).cast("bigint")
    )
    loss_start = (col("loss_end") - col("reply_chars")).alias("loss_start")
    return with_loss_end_df.select(
        "conv_id", "n_turns", "is_last", "text", loss_start, "loss_end"
    )


def _format_turn(turn: Column) -> Column:
    role = url_encode(turn["role"])
    return concat(lit(TURN_START), role, lit("\n"), escape(turn["text"]), lit(TURN_END))
