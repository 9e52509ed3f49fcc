"""Tests for building training examples from conversations. All turns and injected special tokens are synthetic."""

import hashlib
from itertools import groupby, product

from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.llm import chat
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.queries import conversation_digests
from tests.build import create_df
from tests.compare import assert_rows_equal, get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (-1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
    (-1, 1, "assistant", "<\\|😀|> <"),
    (-2, 0, "system", None),
    (-2, None, "assistant", "no number"),
    (-2, 1, None, "no role"),
    (-2, 1, "tool\n<|im_end|>+ é", ""),
    *[(-2, 2, "assistant", "twice")] * 2,
    (-3, 0, "user", "never answered"),
    (-4, 0, "assistant", "long " * 100_000),
    (-4, 1, "assistant", None),
    (None, 0, "assistant", "no conversation"),
]


def compute_expected_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_turns = sorted(
        (str(conv), n is None, n, role or "", text or "", conv)
        for conv, n, role, text in turns
    )
    for conv_id, rows in groupby(sorted_turns, lambda row: row[-1]):
        messages = [row[3:5] for row in rows]
        target = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(
            "".join(f"{r}\n{t}\n" for r, t in messages)
        ), len(target), sha256(target)


def test_each_reply_is_the_only_loss_target_of_its_example(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé!"),
        ("user", "<|x"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    turns_df = create_df(
        spark,
        [(7, turn_no, *message) for turn_no, message in enumerate(messages)][::-1],
        SCHEMA,
    )
    name_collision_df = turns_df.withColumns(
        dict.fromkeys(["turns", "place", "written", "loss_end"], lit("x"))
    )
    first_text = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé!<|im_end|>\n"
    )
    second_text = (
        first_text
        + "<|im_start|>user\n<\\|x<|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    examples = chat.expand_replies(name_collision_df).collect()
    assert_rows_equal(
        [
            (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
            for row in examples
        ],
        [(2, first_text, "Hé!"), (4, second_text, "No")],
    )


def test_escape_round_trips_and_leaves_no_special_tokens(spark):
    texts_df = create_df(
        spark,
        [("".join(chars),) for chars in product("<\\|a", repeat=6)],
        "text string",
    )
    escaped = chat.escape(col("text"))
    assert texts_df.filter(
        escaped.contains("<|") | (chat.unescape(escaped) != col("text"))
    ).isEmpty()


def test_turns_and_replies_round_trip_through_examples(spark, sample):
    turns = [
        *map(tuple, read_corpus(spark, sample, "conversations").collect()),
        *EDGE_CASE_TURNS,
    ]
    result_df = conversation_digests(create_df(spark, turns, SCHEMA))
    assert get_physical_plan(result_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df.drop("formatted_chars", "n_examples"), compute_expected_digests(turns)
    )


def test_examples_are_independent_of_chunk_size(spark):
    turns_df = create_df(spark, EDGE_CASE_TURNS, SCHEMA)
    expected = chat.expand_replies(turns_df, keep_tails=True).collect()
    for chunk_size in (1, 2, 5):
        assert_rows_equal(
            chat.expand_replies(turns_df, keep_tails=True, stretch_turns=chunk_size),
            expected,
        )


def test_long_conversation_is_expanded_across_partitions(spark):
    turns = [(None, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(1281)]
    turns_df = create_df(spark, turns, SCHEMA)
    partition_counts = (
        chat.expand_replies(turns_df, stretch_turns=16)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 640
    assert len(partition_counts) >= min(spark.sparkContext.defaultParallelism, 4)
    all_turns = turns + EDGE_CASE_TURNS
    result_df = conversation_digests(create_df(spark, all_turns, SCHEMA))
    assert_rows_equal(
        result_df.drop("formatted_chars", "n_examples"),
        compute_expected_digests(all_turns),
    )


def test_empty_input_returns_no_digests(spark):
    assert conversation_digests(create_df(spark, [], SCHEMA)).collect() == []
