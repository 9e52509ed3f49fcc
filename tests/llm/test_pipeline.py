"""End-to-end tests from raw documents to a training mix, on a synthetic corpus with a case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import decontamination
from tallyhouse.llm.latent_space import NUM_FEATURES, fit_space, hash_normalized_words
from tallyhouse.llm.steps import store
from tests.build import create_df
from tests.llm.texts import (
    COLUMNS,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_ROWS = [(n, generate_text(n, 150), "en", f"source {n % 3}") for n in range(40)]
ROWS = [
    *CLEAN_ROWS,
    (50, generate_text(50, 60).replace(" ", "$$$ "), "en", "source 0"),
    (51, CLEAN_ROWS[1][1], "en", "source 0"),
    (52, replace_random_words(CLEAN_ROWS[2][1], 52, 2), "en", "source 0"),
    (53, f"{generate_text(53, 80)}.{PASSAGE}", "en", "source 1"),
    (54, f"{generate_text(54, 80)}!{PASSAGE}", "en", "source 1"),
    (55, PASSAGE, "en", "source 1"),
    (56, f"{generate_text(56, 80)} {ITEM}", "en", "source 2"),
    *make_edge_case_rows(),
]


def write_input_tables(spark, folder, rows):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_cases(spark, out):
    write_input_tables(spark, out, ROWS)
    stage_dfs = [spark.read.parquet(f"{out}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], out)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[-1].columns == [*COLUMNS, "copy"]

    raw, filtered, doc_deduped, span_deduped, decontaminated, mixed = (
        Counter(df.collect()) for df in stage_dfs
    )

    def get_doc_ids(rows):
        return {row.doc_id for row in rows}

    assert filtered <= raw and get_doc_ids(raw - filtered) == {
        50,
        9001,
        9002,
        9003,
        9004,
        9006,
        None,
    }
    assert (
        doc_deduped <= filtered
        and get_doc_ids(filtered - doc_deduped) == {51, 52, 9007}
        and 9007 in get_doc_ids(doc_deduped)
    )
    assert get_doc_ids(doc_deduped - span_deduped) == {54, 55}
    (trimmed_row,) = span_deduped - doc_deduped
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        f"{generate_text(54, 80)}!",
        len(generate_text(54, 80)) + 1,
    )
    assert decontaminated <= span_deduped and get_doc_ids(
        span_deduped - decontaminated
    ) == {56}
    assert {row[:-1] for row in mixed} <= set(decontaminated) and {
        row["copy"] for row in mixed
    } == {0, 1}


def test_decontamination_fits_latent_space_on_all_documents(spark, out, monkeypatch):
    def fit_and_record(*args):
        spaces.append(fit_space(*args))
        return spaces[-1]

    # About 100,000 passages. Each text has a unique word, which only gets a vector if that text is included in the fit.
    spaces = []
    words = [f"word{n}" for n in range(100)]
    write_input_tables(
        spark,
        out,
        [*((n, f"{word} " * 16_000) for n, word in enumerate(words)), (100, ITEM)],
    )
    monkeypatch.setattr(decontamination, "fit_space", fit_and_record)
    decontaminated_df = corpus_pipeline.drop_leaks(
        spark, spark.read.parquet(f"{out}/documents.parquet"), out
    )
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(100))
    (space,), (hashes, _) = spaces, hash_normalized_words(
        [word.encode() for word in words]
    )
    assert space[hashes % NUM_FEATURES].any(axis=1).sum() == len(words)


def test_missing_benchmark_raises_before_any_stage_runs(spark, out, events):
    create_documents_df(spark, CLEAN_ROWS).write.parquet(f"{out}/documents.parquet")
    with pytest.raises(FileNotFoundError, match="benchmark"):
        corpus_pipeline.run(spark, out)
    assert events("stage_written") == []


def test_all_stages_run_on_empty_corpus(spark, out, events):
    write_input_tables(spark, out, [])
    assert corpus_pipeline.run(spark, out).collect() == []
    assert [event["stage"] for event in events("stage_written")] == [
        *dict(corpus_pipeline.STAGES)
    ]
