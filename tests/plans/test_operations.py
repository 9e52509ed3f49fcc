"""Tests for monitoring reports and the prepared-layer refresh."""

import pytest

from tallyhouse.plans.monitoring import check_sql, timeliness, validity
from tallyhouse.plans.prepared.check_sql import LAYER_SUMMARIES
from tallyhouse.plans.prepared.refresh import prepared_layers_refresh
from tests.compare import assert_matches_sql, job_name


@pytest.mark.parametrize(
    "job, sql",
    [
        (validity.column_length_violations, check_sql.LENGTH_VIOLATIONS),
        (timeliness.feed_gap_alerts, check_sql.FEED_GAPS),
        (timeliness.usage_latency_report, check_sql.LATENCIES),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, rough, job, sql):
    assert_matches_sql(job(spark, rough), rough, sql)


def test_audit_quarantines_all_reported_short_lines(spark, rough, out):
    audit_df = validity.landing_file_audit(spark, rough, out)
    assert_matches_sql(audit_df, rough, check_sql.FILE_AUDIT)
    quarantined_df = spark.read.parquet(f"{out}/quarantine/short_lines")
    assert (
        quarantined_df.count() == sum(row.short_lines for row in audit_df.collect()) > 0
    )


def test_message_quarantine_is_idempotent(spark, rough, out):
    for _ in range(2):
        assert_matches_sql(
            validity.message_quarantine(spark, rough, out),
            rough,
            check_sql.BAD_MESSAGES,
        )


def test_failed_layer_keeps_existing_table_and_does_not_block_other_layers(
    spark, rough, tables, out, events
):
    summary_df = prepared_layers_refresh(spark, rough, out, schema="prepared")
    assert_matches_sql(summary_df, rough, LAYER_SUMMARIES)
    row_counts = {event["layer"]: event["row_count"] for event in events("layer_built")}
    assert len(row_counts) == 4
    assert {
        layer: spark.table(f"prepared.{layer}").count() for layer in row_counts
    } == row_counts

    path_without_ticks = tables.add("cdr_data", [])
    with pytest.raises(FileNotFoundError):
        prepared_layers_refresh(
            spark, path_without_ticks, out, ["forex_data_1", "cdr_data_2"], "prepared"
        )
    assert [event["layer"] for event in events("layer_failed")] == ["forex_data_1"]
    assert spark.table("prepared.forex_data_1").count() == row_counts["forex_data_1"]
    assert spark.table("prepared.cdr_data_2").isEmpty()
    assert events("layer_built")[-1]["first_time"] is None


def test_refresh_rejects_unknown_layers(spark, rough):
    with pytest.raises(ValueError):
        prepared_layers_refresh(spark, rough, layers=["cdr_data_9"])
