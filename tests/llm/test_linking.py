"""Tests for connected components whose edges span multiple partitions."""

import random

from tallyhouse.llm.corpus import DOC_KEY_TYPE
from tallyhouse.llm.linking import find_components
from tallyhouse.llm.steps import store
from tests.build import create_df
from tests.compare import assert_rows_equal


def create_links_df(spark, edges):
    rows = [tuple({"id": node, "text_hash": -node} for node in edge) for edge in edges]
    return create_df(spark, rows, f"source {DOC_KEY_TYPE}, target {DOC_KEY_TYPE}")


def test_path_and_hub_are_contracted_across_tasks_into_exact_components(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(0).sample(range(-16, 0), 16)
    hub_edges = [(leaf, 1000) for leaf in range(1000)]
    materialized_dfs = []

    def materialize(df):
        materialized_dfs.append(store(df))
        return materialized_dfs[-1]

    components_df = find_components(
        create_links_df(spark, [*zip(path, path[1:]), *hub_edges, *hub_edges]),
        materialize,
    )
    expected = [(node, -16) for node in path] + [(node, 0) for node in range(1001)]
    assert_rows_equal(components_df.select("doc.id", "component.id"), expected)
    (star_edges_df,) = materialized_dfs
    edges_per_task = [
        row["count"]
        for row in star_edges_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(edges_per_task) < len(hub_edges) / 4
