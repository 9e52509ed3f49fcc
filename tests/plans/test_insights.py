"""Tests for approximate aggregates and models, checked against exact results and held-out data."""

from datetime import date

import numpy as np
import pytest

from tallyhouse.plans.usage import insights
from tallyhouse.plans.usage.check_sql import BILLABLE_USAGE, SUBSCRIBER_TOTALS, USAGE
from tests.build import at
from tests.compare import assert_matches_sql, assert_rows_equal, connect
from tests.operators.test_graph import expected_ranks


def test_approx_subscriber_count_is_exact_at_low_cardinality(spark, rough):
    exact_sql = f"""
    SELECT tower_id, event_date, count(*) AS records, count(DISTINCT msisdn) AS approx_subscribers
    FROM {BILLABLE_USAGE} WHERE tower_id IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        insights.approx_tower_subscribers(spark, rough), rough, exact_sql
    )


def test_approx_subscriber_count_is_close_at_high_cardinality_and_ignores_duplicates(
    spark, tables
):
    msisdns = [str(number) for number in range(40_000)]
    tables.add(
        "cdr_data",
        [
            {"msisdn": msisdn, "tower_id": 1, "event_datetime": at()}
            for msisdn in msisdns
        ],
    )
    baseline = insights.approx_tower_subscribers(
        spark, tables.add("cdr_voice", [])
    ).first()
    callers = msisdns[::-2]
    tables.add(
        "cdr_voice",
        [{"msisdn": msisdn, "tower_id": 1, "start_time": at()} for msisdn in callers],
    )
    with_duplicates = insights.approx_tower_subscribers(spark, tables.path).first()
    assert (
        baseline.approx_subscribers
        == with_duplicates.approx_subscribers
        == pytest.approx(40_000, rel=0.04)
    )


def test_duration_quantiles_are_within_rank_error_tolerance(spark, larger_sample):
    groups = connect(larger_sample).execute("""
        SELECT start_time::DATE, call_type, list(call_duration_sec) FROM cdr_voice
        WHERE start_time IS NOT NULL AND call_duration_sec IS NOT NULL GROUP BY ALL
    """)
    durations = {
        (day, call_type): np.array(values)
        for day, call_type, values in groups.fetchall()
    }
    for row in insights.approx_call_duration_quantiles(spark, larger_sample).collect():
        values = durations.pop((row.call_date, row.call_type))
        assert row.calls == len(values)
        for name, quantile in insights.DURATION_QUANTILES.items():
            assert row[name] in values
            assert (
                (values < row[name]).mean() - 0.01
                <= quantile
                <= (values <= row[name]).mean() + 0.01
            )
    assert not durations


def test_heavy_hitter_website_counts_are_exact(spark, rough):
    exact_sql = """
    SELECT website_url, count(*) AS approx_records, (sum(count(*)) OVER ())::BIGINT AS total_records
    FROM cdr_data WHERE website_url IS NOT NULL GROUP BY 1 QUALIFY approx_records >= 0.002 * total_records
    """
    assert_matches_sql(insights.approx_heavy_websites(spark, rough), rough, exact_sql)


def test_call_graph_rank(spark, rough):
    calls = (
        connect(rough)
        .execute("SELECT msisdn, dest_nr FROM cdr_voice WHERE msisdn <> dest_nr")
        .fetchall()
    )
    assert_rows_equal(insights.call_graph_rank(spark, rough), expected_ranks(calls, 20))


def test_segments_converge_and_outperform_volume_quartiles(
    spark, larger_sample, configure
):
    result_df = insights.subscriber_usage_segments(spark, larger_sample)
    assert_matches_sql(result_df.drop("segment"), larger_sample, SUBSCRIBER_TOTALS)
    rows = result_df.orderBy("total_bytes", "msisdn").collect()
    features = np.log1p(np.maximum([row[1:5] for row in rows], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroid_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(rows)), labels], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(
        np.array([row.segment for row in rows])
    )
    baseline_dist, _ = compute_centroid_distances(np.arange(len(rows)) * 4 // len(rows))
    assert (
        assigned_dist == nearest_dist
    ).mean() >= 0.98 and assigned_dist.sum() <= baseline_dist.sum()

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(insights.subscriber_usage_segments(spark, larger_sample), rows)


def test_forecast_outperforms_mean_baseline_on_held_out_day(spark, larger_sample):
    hourly_means_sql = f"""
    SELECT category, count(*) / 144 FROM {USAGE}
    WHERE event_time::DATE BETWEEN '2024-01-01' AND '2024-01-06' GROUP BY ALL
    """
    means = dict(connect(larger_sample).execute(hourly_means_sql).fetchall())
    rows = insights.hourly_traffic_forecast(spark, larger_sample).collect()
    squared_error = sum(
        (row.forecast_records - row.actual_records) ** 2 for row in rows
    )
    assert (
        squared_error
        <= sum((means[row.category] - row.actual_records) ** 2 for row in rows) / 2
    )


def test_forecast_zero_fills_missing_hours_and_excludes_target_day_from_training(
    spark, tables
):
    tables.add("cdr_data", [])
    tables.add(
        "cdr_voice",
        [{"start_time": at(75, day)} for day in (1, 2, 2, 3, 4, 4, 5)] + [{}],
    )
    rows = insights.hourly_traffic_forecast(
        spark, tables.path, date(2024, 1, 4), training_days=2
    ).collect()
    assert len(rows) == 48
    assert [row for row in rows if row[2:] != (0, 0.0)] == [
        ("call", at(60, day=4), 2, 1.5)
    ]


def test_forecast_is_robust_to_single_spike_and_outage(spark, tables):
    calls_per_day = {1: 2, 2: 900, 3: 4, 4: 0, 5: 3, 6: 3}
    tables.add("cdr_data", [])
    for day, call_count in calls_per_day.items():
        tables.add("cdr_voice", [{"start_time": at(day=day)}] * call_count)
    forecast_df = insights.hourly_traffic_forecast(spark, tables.path)
    assert_rows_equal(
        forecast_df.filter("forecast_records > 0"), [("call", at(day=7), 0, 3.0)]
    )
