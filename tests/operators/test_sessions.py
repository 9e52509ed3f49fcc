"""Tests for sessionization and gap detection, checked against pure-Python reference implementations."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from tallyhouse.operators.sessions import (
    aggregate_bursts,
    join_spans,
    find_gaps,
    sessionize_visits,
)
from tests.build import at, create_df
from tests.compare import assert_rows_equal

MAX_GAP = timedelta(minutes=10)


def generate_visits(seed):
    """Generate (key, place, time) rows with timestamp ties, duplicates, and gaps at and just above MAX_GAP."""
    rng = random.Random(seed)
    gaps = [timedelta(seconds=seconds) for seconds in (0, 0, 1, 3, 5, 9)] * 5
    gaps += [MAX_GAP, MAX_GAP + timedelta(microseconds=1), timedelta(hours=9)]
    visits = []
    for key, count in enumerate([600, 90, 5, 5, 3, 1]):
        time, place = at(), 1
        for _ in range(count):
            time += rng.choice(gaps)
            place = rng.randrange(3) if rng.random() < 0.3 else place
            visits.append((key, place, time))
    rng.shuffle(visits)
    return visits


def expected_stays(visits, max_gap):
    sessions = []
    for key, place, time in sorted(
        visits, key=lambda visit: (visit[0], visit[2], visit[1])
    ):
        if (
            sessions
            and sessions[-1][:2] == [key, place]
            and (max_gap is None or time - sessions[-1][3] <= max_gap)
        ):
            sessions[-1][3:] = time, sessions[-1][4] + 1
        else:
            sessions.append([key, place, time, time, 1])
    return sessions


@pytest.mark.parametrize(
    "max_gap, min_events", [(MAX_GAP, 3), (None, 1), (timedelta(seconds=4), 2)]
)
def test_sessionize_visits_matches_reference(spark, any_key_size, max_gap, min_events):
    visits = generate_visits(min_events)
    schema = "key int, place int, start timestamp_ntz, end timestamp_ntz, events int"
    spans_df = create_df(spark, [(*visit, visit[2], 1) for visit in visits], schema)
    expected = [
        session
        for session in expected_stays(visits, max_gap)
        if session[4] >= min_events
    ]
    assert_rows_equal(
        sessionize_visits(spans_df, "key", "place", max_gap, min_events), expected
    )


def test_merged_bursts_match_event_level_sessions(spark):
    visits = [(key, 1, time) for key, _, time in generate_visits(5)]
    df = create_df(spark, visits, "key int, events int, time timestamp_ntz")
    sessions_df = join_spans(
        aggregate_bursts(df, "key", "time", MAX_GAP, ["events"]),
        "key",
        MAX_GAP,
        ["events"],
    )
    assert_rows_equal(
        sessions_df, [(key, *rest) for key, _, *rest in expected_stays(visits, MAX_GAP)]
    )


def test_find_gaps_matches_reference(spark):
    events = sorted((key, time) for key, _, time in generate_visits(6))
    expected = [
        (key, time, next_time)
        for (key, time), (next_key, next_time) in pairwise(events)
        if key == next_key and next_time - time > MAX_GAP
    ]
    assert_rows_equal(
        find_gaps(
            create_df(spark, events, "key int, time timestamp_ntz"),
            "key",
            "time",
            MAX_GAP,
        ),
        expected,
    )
