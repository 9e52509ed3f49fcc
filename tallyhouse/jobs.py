"""Registry of CLI jobs, grouped by domain. Each job is a function whose first argument is the SparkSession."""

from tallyhouse.plans.crm import billing, current, history, upserts
from tallyhouse.plans.forex import bars, indicators, rates
from tallyhouse.plans.ledger import intake, payments, settlement, statements
from tallyhouse.plans.monitoring import timeliness, validity
from tallyhouse.plans.prepared import refresh
from tallyhouse.plans.profiles import reports as profile_reports
from tallyhouse.plans.retail import daily_load, order_files, sales
from tallyhouse.plans.retail import reports as retail_reports
from tallyhouse.plans.text import lines
from tallyhouse.plans.usage import (
    costs,
    counters,
    daily_loads,
    insights,
    records,
    summaries,
    towers,
    voice,
)
from tallyhouse.streaming import (
    analytics,
    crm,
    forex,
    profiles,
    usage_billing,
    usage_files,
    usage_sessions,
    usage_topics,
    usage_windows,
)

JOBS_BY_DOMAIN = {
    "retail": (
        retail_reports.report_daily_gender_purchases,
        retail_reports.report_user_purchases,
        retail_reports.report_day_gender_purchases,
        retail_reports.load_day_store_sales,
        daily_load.ingest_raw_shards,
        daily_load.describe_raw_shards,
        daily_load.aggregate_sales_shard,
        daily_load.retail_sales_shard_aggregate,
        daily_load.backfill_sales,
        daily_load.reload_sales_day,
        daily_load.retail_shard_backfill,
        sales.retail_order_enrichment,
        sales.retail_source_preview,
        order_files.load_order_files,
    ),
    "profiles and text": (
        profile_reports.write_marketing_file,
        profile_reports.write_gender_split,
        profile_reports.write_join_date_counts,
        profile_reports.write_state_counts,
        profile_reports.write_profile_reports,
        profiles.stream_profile_gender_counts,
        lines.text_word_counts,
    ),
    "usage": (
        records.usage_unified_log,
        costs.daily_usage_cost,
        costs.daily_usage_cost_compat,
        costs.hourly_usage_cost_wak,
        summaries.usage_rollup_15_30_60,
        summaries.usage_statement,
        daily_loads.usage_late_row_refresh,
        voice.voice_daily_usage,
        voice.voice_usage_summary,
        voice.store_calls,
        voice.look_up_summary,
        voice.look_up_days,
        towers.tower_sessions,
        towers.tower_runs,
        towers.tower_sessions_hourly,
        insights.approx_tower_subscribers,
        insights.approx_call_duration_quantiles,
        insights.approx_heavy_websites,
        insights.call_graph_rank,
        insights.subscriber_usage_segments,
        insights.hourly_traffic_forecast,
    ),
    "usage streams": (
        usage_files.persist_landed_records,
        usage_files.publish_landed_records,
        usage_files.run_usage_chain,
        counters.look_up_daily_usage,
        counters.reconcile_counters,
        usage_topics.cdr_topics_upsert,
        usage_topics.stream_daily_data_summary,
        usage_topics.stream_daily_voice_summary,
        usage_topics.look_up_daily_summaries,
        usage_billing.stream_usage_dedup,
        usage_billing.stream_daily_cost_wak,
        usage_billing.topics_live_pricing,
        usage_windows.stream_sliding_tower_load,
        usage_windows.stream_late_usage,
        usage_windows.stream_closed_windows,
        usage_windows.stream_early_results,
        usage_sessions.stream_activity_sessions,
        usage_sessions.stream_tower_sessions,
    ),
    "customers": (
        current.crm_customer_profile,
        upserts.crm_account_upsert,
        upserts.crm_address_upsert,
        upserts.crm_device_upsert,
        history.crm_account_history,
        billing.crm_running_balance,
        billing.usage_by_owner,
        billing.usage_owner_at_event_time,
        billing.state_daily_revenue,
        crm.crm_changes_to_topics,
        crm.crm_change_replication,
        crm.crm_end_to_end,
        crm.ingest_change_topics,
    ),
    "currency": (
        rates.forex_hourly_rates,
        bars.forex_bars,
        bars.forex_incremental_refresh,
        indicators.forex_indicator_layer,
        indicators.forex_indicator_layer_compat,
        indicators.forex_atr_close,
        forex.forex_tick_publish,
        forex.forex_tick_ingest,
        forex.forex_end_to_end,
        forex.stream_forex_bars,
    ),
    "ledger": (
        intake.ledger_person_registry,
        intake.ledger_expense_intake,
        intake.ledger_request_admission,
        payments.ledger_payment_validation,
        payments.ledger_apply_payments,
        payments.ledger_payment_expenses,
        statements.ledger_expense_totals,
        statements.ledger_open_expenses,
        statements.ledger_requests_sent,
        statements.ledger_requests_received,
        statements.ledger_requests_by_urgency,
        statements.ledger_person_balances,
        settlement.ledger_settlement_run,
        settlement.ledger_debt_groups,
    ),
    "operations": (
        refresh.prepared_layers_refresh,
        analytics.topics_to_prepared_layers,
        validity.landing_file_audit,
        validity.message_quarantine,
        validity.column_length_violations,
        timeliness.feed_gap_alerts,
        timeliness.usage_latency_report,
        usage_topics.consumer_metrics,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs}
