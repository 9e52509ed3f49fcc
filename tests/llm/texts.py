"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tests.build import create_df

# Extra columns whose names collide with the operators' own columns or need special quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "given",
    "group",
    "spans",
    "words",
    "_key_hash",
    "a.b",
    "KEPT",
    "n_words",
    "size",
)
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", *CONFLICTING_COLUMNS]
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a deterministic, seed-specific sequence of `n_words` synthetic words."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(repr(seed))
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = generate_text((seed, pos), 1) + "x"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def make_edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Return rows covering null, blank, unusual Unicode and long texts, a duplicate row, an ID with two texts, and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "É é 😀\x00\x1c K"),
        (9005, generate_text("long", long_text_words)),
        (9006, "z" * 3000),
        *[(9007, generate_text("repeated row", 80))] * 2,
        (9008, generate_text("one text", 80)),
        (9008, generate_text("another text", 80)),
        (None, generate_text("no id", 80)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples, adding n_chars and CONFLICTING_COLUMNS."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    full_rows = [
        (*row, None if row[1] is None else len(row[1]), *CONFLICTING_COLUMNS)
        for row in padded_rows
    ]
    return create_df(spark, full_rows, SCHEMA)


def collect_and_verify(
    result_df: DataFrame, input_rows: list[tuple], *overwritten_columns: str
) -> list[Row]:
    """Collect the result, asserting that input rows and passthrough columns are preserved and column names are unique."""
    results = result_df.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in input_rows
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(
        row[name] == name
        for row in results
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
    return results


def parametrize_random_cases(
    make_case: Callable[[random.Random], tuple], n_cases: int = 500
) -> Callable:
    """Run the decorated test on `n_cases` argument tuples from `make_case`, using fixed seeds for reproducibility."""

    def decorator(test_func: Callable) -> Callable:
        def wrapper() -> None:
            for seed in range(n_cases):
                test_func(*make_case(random.Random(seed)))

        return wrapper

    return decorator


def random_list(
    rng: random.Random, population: Sequence, max_length: int, least: int = 0
) -> list:
    """Sample between `least` and `max_length` items, with replacement, from a random prefix of `population`."""
    return rng.choices(
        population[: rng.randint(1, len(population))], k=rng.randint(least, max_length)
    )
