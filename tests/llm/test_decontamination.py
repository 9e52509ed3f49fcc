"""Tests for detecting benchmark items injected into documents. The items and their answers are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import LeakSearchConfig, find_leaks
from tests.build import create_df
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

ITEMS = [generate_text(("item", n), 10 + 3 * n) for n in range(40)]
QUESTION = generate_text("question", 30)
ANSWER = "forty two quills"
BENCHMARK = [
    *((n, item, None) for n, item in enumerate(ITEMS)),
    *[(50, QUESTION, ANSWER)] * 2,
    (51, None, None),
    (52, "too short to tell", None),
    (None, generate_text("unnamed", 20), None),
]
SCHEMA = "item_id bigint, text string, answer string"


def embed_in_prose(text, seed):
    return f"{generate_text((seed, 0), random.Random(seed).randrange(60))} {text}\n{generate_text((seed, 1), 40)}"


def perturb_text(item):
    """Replace 10% of the words, swap two, insert one, and change the case and punctuation."""
    words = replace_random_words(item, item, len(item.split()) // 10).split()
    words[1:3] = words[2], words[1]
    words.insert(len(words) // 2, "indeed")
    return ", ".join(words).upper()


ROWS = [
    *((n, embed_in_prose(item, n)) for n, item in enumerate(ITEMS)),
    *(
        (100 + n, embed_in_prose(perturb_text(item), 100 + n))
        for n, item in enumerate(ITEMS)
    ),
    *(
        (200 + n, embed_in_prose(" ".join(item.split()[::-1]), 200 + n))
        for n, item in enumerate(ITEMS)
    ),
    (300, embed_in_prose(f"{replace_random_words(QUESTION, 0, 12)} {ANSWER}", 300)),
    (301, embed_in_prose(replace_random_words(QUESTION, 0, 12), 301)),
    (302, embed_in_prose(f"{ANSWER} too short to tell", 302)),
    (
        303,
        f"{generate_text('before', 20_000)} {ITEMS[3]} {generate_text('unnamed', 20)}",
    ),
    (304, f"{'spam ' * 100}{ITEMS[2]}{' spam' * 100}"),
    (305, embed_in_prose(" ".join(ITEMS[39].split()[50:70]), 305)),
    (306, embed_in_prose(" ".join(ITEMS[39].split()[50:69]), 306)),
    *make_edge_case_rows(10),
]


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(block_bytes=9000, fit_passages=500, dimensions=64),
        LeakSearchConfig(
            block_bytes=6500, fit_passages=500, dimensions=64, blocks_per_pass=2
        ),
    ],
    ids=["one block", "blocks in one pass", "blocks in two passes"],
)
def test_flags_only_exact_and_fuzzy_matches(spark, search):
    results = collect_and_verify(
        find_leaks(
            create_documents_df(spark, ROWS),
            create_df(spark, BENCHMARK, SCHEMA),
            search,
        ),
        ROWS,
    )
    leaks = {
        row.doc_id: {leak.item_id: leak for leak in row.leaks}
        for row in results
        if row.contaminated
    }
    injected_leaks = {
        id_offset + n: {n} for n in range(len(ITEMS)) for id_offset in (0, 100)
    }
    expected = injected_leaks | {300: {50}, 303: {3, None}, 304: {2}, 305: {39}}
    assert {doc_id: set(items) for doc_id, items in leaks.items()} == expected
    assert all(
        leaks[n][n].overlap == 1 > leaks[100 + n][n].overlap for n in range(len(ITEMS))
    )
    assert (leaks[300][50].overlap, leaks[300][50].has_answer) == (0.6, True)
    assert all(len(row.leaks) == len(expected.get(row.doc_id, ())) for row in results)


def test_handles_empty_documents_or_benchmark(spark):
    config = LeakSearchConfig(dimensions=4)
    assert (
        find_leaks(
            create_documents_df(spark, []), create_df(spark, BENCHMARK, SCHEMA), config
        ).collect()
        == []
    )
    result_df = find_leaks(
        create_documents_df(spark, [(1, None), (2, "text")]),
        create_df(spark, [], SCHEMA),
        config,
    )
    assert [row.contaminated for row in result_df.collect()] == [False, False]


def test_leak_report_matches_brute_force_search(spark, larger_sample):
    def read_normalized_texts(table_name):
        rows = pq.read_table(f"{larger_sample}/{table_name}.parquet").to_pylist()
        return {
            next(iter(row.values())): " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    report_df = queries.benchmark_leaks(spark, larger_sample)
    assert (
        expected
        and {row.doc_id for row in report_df.filter("contaminated").collect()}
        == expected
    )
