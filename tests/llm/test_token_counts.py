"""Tests for WordPiece token counts, using greedy matching and a WordPiece tokenizer as references."""

import os

import pytest
from tokenizers.models import WordPiece

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    make_edge_case_rows,
    parametrize_random_cases,
    random_list,
    split_words,
)


def count_greedy_tokens(word, vocabulary, length_limit=40):
    remaining, count = b" " + word, 0
    while remaining:
        match_length = max(
            (
                length
                for length in range(1, length_limit)
                if remaining[:length] in vocabulary
            ),
            default=0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def pieces_and_word(chance):
    prefixes = chance.choices([b"", b" "], k=chance.randint(5, 60))
    return {
        prefix + bytes(random_list(chance, b"ab", 4)) for prefix in prefixes
    }, bytes(random_list(chance, b"ab", 20))


@parametrize_random_cases(pieces_and_word, 2000)
def test_automaton_count_matches_greedy_tokenization(vocabulary, word):
    assert WordPieceCounter(vocabulary).count(word) == count_greedy_tokens(
        word, vocabulary
    )


def test_untokenizable_word_counts_as_one_unknown_token(spark, tmp_path):
    (vocabulary_path := tmp_path / "made_up.txt").write_text(
        "a\nabcdx\n##b\n##c\n##cdy\n##dz\n"
    )
    counts_df = count_tokens(
        create_documents_df(spark, [(1, " abcdz\ta "), (2, "abcd b")]),
        str(vocabulary_path),
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"),
        [(1, 2, 5, 0), (2, 2, 2, 2)],
    )
    assert (
        count_tokens(create_documents_df(spark, []), str(vocabulary_path)).collect()
        == []
    )


def test_counts_edge_case_rows_with_byte_level_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = make_edge_case_rows()
    vocabulary = set(read_vocabulary(path))
    for row in collect_and_verify(
        count_tokens(create_documents_df(spark, rows), path), rows, "n_words"
    ):
        counts = [
            count_greedy_tokens(word.encode(), vocabulary)
            for word in split_words(row.text)
        ]
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(counts),
            sum(counts),
            0,
        )


def test_report_matches_tokenizer_in_single_pass_without_shuffle(spark, sample):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    token_to_id = {
        token.decode(): token_id
        for token_id, token in enumerate([b"[UNK]", *vocabulary])
    }
    model = WordPiece(
        token_to_id, continuing_subword_prefix="", max_input_chars_per_word=10**6
    )
    expected = []
    for doc_id, text in read_corpus(spark, sample).select("doc_id", "text").collect():
        token_ids = [
            token.id
            for word in split_words(text)
            for token in model.tokenize(" " + word)
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(token_ids), token_ids.count(0))
        )
    report_df = queries.word_piece_counts(spark, sample)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("piece_counts(") == 1
    )
    assert_rows_equal(report_df, expected)


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError):
        read_vocabulary("vocabulary.bin")
