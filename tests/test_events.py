"""Funnels, visits and daily users on small made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curata.operators.events import DailyUsers, funnel
from curata.plans import events as plans
from curata.sources.schemas import DECLARED
from curata.sources.storage import join, new_run_dir
from curata.streaming import jobs

T0 = dt.datetime(2024, 3, 30, 22)
TYPES = ("view", "click", "purchase")


def _events(spark, rows):
    """Events (user, minutes after T0, type), with ids in order."""
    return spark.createDataFrame([(k, T0 + dt.timedelta(minutes=m), u, t, None, None) for k, (u, m, t) in enumerate(rows)], DECLARED["events"])


def test_funnel_equals_trying_all_chains(spark):
    rng = random.Random(5)
    rows = [(rng.choice([7, 7, 7, *range(20)]), rng.randrange(400), rng.choice([*TYPES, "other"])) for _ in range(700)] + [(99, 3, "view")]
    window = 25
    expected = {}
    for user in {u for u, _, _ in rows}:
        at = lambda k: [m for u, m, t in rows if u == user and t == TYPES[k]]
        chains = [(-1, a, -a) for a in at(0)] + [(-2, b, -a) for a in at(0) for b in at(1) if a < b <= a + window]
        chains += [(-3, c, -a) for a in at(0) for b in at(1) if a < b for c in at(2) if b < c <= a + window]
        if chains:
            expected[user] = min(chains)
    found = funnel(_events(spark, rows), TYPES, dt.timedelta(minutes=window)).collect()
    minutes = lambda t: (t - T0) // dt.timedelta(minutes=1)
    assert {r.user_id: (-r.steps, minutes(r.reached_at), -minutes(r.started_at)) for r in found} == expected
    assert len({steps for steps, _, _ in expected.values()}) == 3


def test_late_events_join_visits_and_restarts_change_nothing(spark, tmp_path):
    """Deliveries arrive out of order, one of them twice; each is read by a run of its own."""
    root, folder = new_run_dir(spark, "visits_test"), str(tmp_path)
    kinds = pa.schema([("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("user_id", pa.int64()), ("event_type", pa.string()), ("value", pa.float64()), ("props", pa.string())])
    deliver = lambda name, rows: pq.write_table(pa.table(list(zip(*rows)), schema=kinds), join(folder, f"events-{name}.parquet"))
    event = lambda k, minute: (k, T0 + dt.timedelta(minutes=minute), 1, "view", None, None)
    visits = lambda df: sorted(((r.session_start - T0).seconds // 60, (r.session_end - T0).seconds // 60, r.events) for r in df.collect())
    steps = [
        ("a", [event(1, 0), event(2, 29), event(3, 60), event(3, 60)], [(0, 29, 2), (60, 60, 1)], [(0, 29, 2)]),
        ("b", [event(4, 200)], [(0, 29, 2), (60, 60, 1), (200, 200, 1)], [(0, 29, 2), (60, 60, 1)]),
        ("c", [event(5, 40), event(1, 0)], [(0, 60, 4), (200, 200, 1)], [(0, 60, 4)]),
    ]
    for name, rows, every, closed in steps:
        deliver(name, rows)
        found = jobs.user_visits_stream(spark, folder, root)
        assert visits(found.all()) == every and visits(found.closed()) == closed


def test_daily_users(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/events.parquet")
    days = {}
    for r in events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts").collect():
        days.setdefault(r.ts.date(), set()).add(r.user_id)
    found = plans.active_users_by_range(spark, small_dir).collect()
    assert len(found) == 3 * ((max(days) - min(days)).days + 1)
    errors = []
    for r in found:
        users = set().union(*(days.get(r.last_day - dt.timedelta(days=k), set()) for k in range(r.days)))
        errors.append((r.est_users - len(users)) / len(users) if users else r.est_users)
    assert max(map(abs, errors)) < 0.1 and (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.03


def test_new_events_change_only_their_days(spark):
    users = DailyUsers(spark, new_run_dir(spark, "users_test"))
    users.add(_events(spark, [(1, 0, "a"), (2, 1, "a"), (3, 2900, "a"), (None, 9000, "a")]), 0)
    before = {r.day: bytes(r.users) for r in users.table.current().collect()}
    for _ in range(2):
        users.add(_events(spark, [(1, 5, "a"), (4, 6, "a")]), 1)
    after = {r.day: bytes(r.users) for r in users.table.current().collect()}
    assert [day for day in after if after[day] != before.get(day)] == [T0.date()]
    ranges = spark.createDataFrame([(T0.date(), 1), (dt.date(2024, 4, 1), 3), (dt.date(2024, 4, 1), 1), (dt.date(2020, 1, 1), 5)], "last_day date, days int")
    assert sorted(tuple(r)[1:] for r in users.distinct_users(ranges).collect()) == [(1, 1), (1, 3), (3, 4), (5, 0)]


@pytest.mark.parametrize("rows", [[], [(None, 1, "view")]])
def test_no_usable_events(spark, rows):
    users = DailyUsers(spark, new_run_dir(spark, "no_users_test"))
    users.add(_events(spark, rows), 0)
    assert users.distinct_users(users.every_day((1,))).collect() == []
    assert funnel(_events(spark, rows), TYPES, dt.timedelta(hours=1)).collect() == []
