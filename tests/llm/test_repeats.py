"""Tests for suffix-array and phrase deduplication, using brute-force window enumeration as the reference."""

import hashlib
import os
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import check_sql, queries
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tallyhouse.llm.pieces import BYTES, split_into_chunks
from tallyhouse.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    sort_suffixes,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    parametrize_random_cases,
    generate_text,
    random_list,
    split_words,
)


def build_corpus():
    """Build rows with exact and near duplicates, a shared footer, periodic texts and small-alphabet texts with many overlaps."""
    page = generate_text("page", 200)
    footer = generate_text("footer", 30)
    rng = random.Random(0)
    texts = [
        *(replace_random_words(page, n, n % 4) for n in range(12)),
        *(
            f"{generate_text(n, 20)}\n{footer} {generate_text(-n, n % 3)}"
            for n in range(1, 40)
        ),
        *(" ".join(rng.choices("aé", k=rng.randrange(90))) for _ in range(40)),
        f"  {generate_text('twice', 20)}\tand\n{generate_text('twice', 20)} ",
        generate_text("halves", 14)[:20],
        generate_text("halves", 14)[20:40],
        generate_text("halves", 14)[:40],
        "q" * 24,
        "w" * 25,
        "ho " * 400,
    ]
    return [
        *zip(rng.sample(range(-50, 200), len(texts)), texts),
        *make_edge_case_rows(),
        (None, page),
    ]


def build_coverage_masks(sequences, window_size, should_remove):
    """Return per-document masks of the symbols in windows where `should_remove(occurrence, first, count)` is true."""
    occurrences_by_window = defaultdict(list)
    for row, sequence in sequences.items():
        for pos in range(len(sequence) - window_size + 1):
            occurrences_by_window[sequence[pos : pos + window_size]].append(
                (float("inf") if row[0] is None else row[0], pos, row)
            )
    masks = {row: np.zeros(len(sequence), bool) for row, sequence in sequences.items()}
    for occurrences in occurrences_by_window.values():
        first = min(occurrence[:2] for occurrence in occurrences)
        for rank, pos, row in occurrences:
            if should_remove((rank, pos), first, len(occurrences)):
                masks[row][pos : pos + window_size] = True
    return masks


def mask_to_spans(mask):
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def kept_bytes(data, mask):
    return np.frombuffer(data, np.uint8)[~mask].tobytes()


@parametrize_random_cases(
    lambda rng: (random_list(rng, [1, 2, 3], 80, least=1), rng.randint(1, 4))
)
def test_longest_previous_factors_match_brute_force(symbols, min_length):
    suffix_array, lcp = sort_suffixes(
        np.array(symbols), np.arange(len(symbols)), len(symbols)
    )
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    for pos, (length, source_pos) in enumerate(
        zip(*longest_previous_factors(suffix_array, lcp, min_length))
    ):
        longest = max(
            (
                len(os.path.commonprefix([symbols[prev_pos:], symbols[pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        assert length == (longest if longest >= min_length else 0)
        assert not length or (
            source_pos < pos
            and symbols[source_pos : source_pos + length] == symbols[pos : pos + length]
        )


@parametrize_random_cases(
    lambda rng: (
        [bytes(random_list(rng, b"ab", 60)) for _ in range(5)],
        rng.randint(1, 12),
    )
)
def test_each_window_is_in_one_chunk_and_identical_windows_share_anchor(
    texts, window_size
):
    symbols, bounds = BYTES.symbols([*texts, b"c" * 12])
    starts, anchors_by_window = [], defaultdict(set)
    for text_index, anchor, start, end, _ in zip(
        *split_into_chunks(symbols, bounds, window_size)
    ):
        assert (
            bounds[text_index] <= start
            and end <= bounds[text_index + 1]
            and end - start < 4 * window_size
        )
        for pos in range(start, end - window_size + 1):
            starts.append(pos)
            anchors_by_window[symbols[pos : pos + window_size].tobytes()].add(anchor)
    assert starts == [
        pos
        for start, end in zip(bounds, bounds[1:])
        for pos in range(start, end - window_size + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(
    "keep_first, max_anchor_bytes", [(True, 10**6), (True, 300), (False, 300)]
)
def test_removes_bytes_in_repeated_windows(spark, keep_first, max_anchor_bytes):
    rows = build_corpus()
    encoded = {row: (row[1] or "").encode() for row in rows}
    masks = build_coverage_masks(
        encoded,
        24,
        lambda occurrence, first, count: (
            occurrence > first if keep_first else count > 1
        ),
    )

    def build_expected_row(row):
        spans = mask_to_spans(masks[row])
        remaining = kept_bytes(encoded[row], masks[row])
        bounds = [0, *(bound for span in spans for bound in span), len(encoded[row])]
        text = "".join(
            encoded[row][start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            row[0],
            row[1] and text,
            len(encoded[row]),
            len(encoded[row]) - len(remaining),
            spans,
            remaining,
        )

    results = collect_and_verify(
        remove_repeated_bytes(
            create_documents_df(spark, rows), 24, keep_first, max_anchor_bytes
        ),
        rows,
    )
    actual = [
        (*r[:2], r.n_bytes, r.n_removed, list(map(tuple, r.removed)), r.kept_bytes)
        for r in results
    ]
    assert_rows_equal(actual, map(build_expected_row, rows))


@pytest.mark.parametrize("max_anchor_words", [10**5, 60])
def test_removes_phrases_seen_in_earlier_documents(spark, max_anchor_words):
    rows = [*build_corpus(), (300, f" \nkeep\t{generate_text('footer', 30)}  this\n")]
    words = {row: tuple(split_words(row[1])) for row in rows}
    masks = build_coverage_masks(
        words, 9, lambda occurrence, first, _: occurrence[0] > first[0]
    )
    expected = [
        (
            row[0],
            [
                word
                for word, is_removed in zip(words[row], masks[row])
                if not is_removed
            ],
            mask_to_spans(masks[row]),
        )
        for row in rows
    ]
    results = collect_and_verify(
        remove_repeated_phrases(create_documents_df(spark, rows), 9, max_anchor_words),
        rows,
    )
    assert_rows_equal(
        [(r.doc_id, split_words(r.text), list(map(tuple, r.removed))) for r in results],
        expected,
    )
    assert all(row[:2] in rows for row in results if not row.n_removed)
    assert [(row.text, row.n_removed) for row in results if row.doc_id == 300] == [
        (" \nkeep\tthis\n", 30)
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_handles_empty_input(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_byte_report_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    encoded = {(doc["doc_id"],): (doc["text"] or "").encode() for doc in docs}
    expected = [
        (
            *row,
            len(mask),
            int(mask.sum()),
            len(mask_to_spans(mask)),
            hashlib.sha256(kept_bytes(encoded[row], mask)),
        )
        for row, mask in build_coverage_masks(
            encoded, 200, lambda occurrence, first, count: count > 1
        ).items()
    ]
    assert_rows_equal(
        queries.repeated_bytes(spark, sample),
        [(*row[:4], row[4].hexdigest()) for row in expected],
    )


def test_phrase_report_matches_sql(spark, sample):
    assert_matches_sql(
        queries.repeated_phrases(spark, sample), sample, check_sql.DUPLICATE_NGRAM_WORDS
    )


def test_byte_removal_drops_split_utf8_characters_and_preserves_others(spark):
    # The characters surrounding the passage in rows 1 and 2 differ, but share the UTF-8 bytes adjacent to it.
    passage = generate_text("passage", 20)
    rows = [
        (1, f"\U0001f600{passage}\U0001f600"),
        (2, f"\ufffd<\ufffd\U0005f600{passage}\U0001f601\ufffd>\ufffd"),
        (3, f"\ufffd{passage}\ufffd"),
    ]
    deduped_df = remove_repeated_bytes(create_documents_df(spark, rows), 24)
    expected = [rows[0], (2, "\ufffd<\ufffd\ufffd>\ufffd"), (3, "\ufffd\ufffd")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
