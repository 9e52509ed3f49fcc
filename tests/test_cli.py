"""Tests for the command-line interface."""

import os
import signal
from datetime import date, timedelta

import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tallyhouse.plans.forex.check_sql import HOURLY_RATES
from tallyhouse.streaming import runner
from tests.build import at
from tests.compare import assert_matches_sql


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_match_job_parameter_types_and_defaults():
    parse = cli.build_parser().parse_args
    args = parse(["tower_sessions", "--tables", "raw", "--max-gap", "2h"])
    assert (args.max_gap, args.min_interactions, args.out) == (
        timedelta(hours=2),
        3,
        None,
    )
    assert parse(
        ["voice_daily_usage", "--tables", "raw", "--end", "2024-01-02"]
    ).end == date(2024, 1, 2)
    assert parse(
        ["prepared_layers_refresh", "--tables", "raw", "--layers", "a", "b"]
    ).layers == ["a", "b"]
    for invalid_argv in (
        ["tower_sessions"],
        ["tower_sessions", "--tables", "raw", "--max-gap", "soon"],
    ):
        with pytest.raises(SystemExit):
            parse(invalid_argv)


def test_shows_or_saves_job_result(spark, sample, out, capsys):
    assert cli.main(["forex_hourly_rates", "--tables", sample, "--show", "1"]) == 0
    assert "zar_per_wak" in capsys.readouterr().out
    assert cli.main(["forex_hourly_rates", "--tables", sample, "--save", out]) == 0
    assert_matches_sql(spark.read.parquet(out), sample, HOURLY_RATES)


def test_sigterm_stops_stream_gracefully(spark, tables, out, monkeypatch):
    tables.add("cdr_voice", [{"msisdn": "001", "start_time": at()}])
    monkeypatch.setattr(
        runner, "report", lambda *_, **__: os.kill(os.getpid(), signal.SIGTERM)
    )
    assert (
        cli.main(
            [
                "stream_usage_dedup",
                "--tables",
                tables.path,
                "--out",
                out,
                "--every",
                "1s",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{out}/calls").count() == 1
    assert not spark.streams.active
