"""Reports on user events, with SQL statements of the results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curata.operators import events
from curata.plans.inputs import Inputs
from curata.sources.storage import new_run_dir

FUNNEL = ("view", "click", "purchase")


def user_funnel(spark: SparkSession, data_dir: str, types: tuple[str, str, str] = FUNNEL, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """How far each user gets from view to click to purchase within a day."""
    return events.funnel(Inputs(spark, data_dir).events, types, window)


USER_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, 1 AS steps, ts AS started_at, ts AS reached_at FROM e WHERE event_type = 'view'
      UNION ALL
      SELECT a.user_id, 2, a.ts, b.ts FROM e a JOIN e b ON b.user_id = a.user_id AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 24 HOURS
      WHERE a.event_type = 'view' AND b.event_type = 'click'
      UNION ALL
      SELECT a.user_id, 3, a.ts, c.ts FROM e a JOIN e b ON b.user_id = a.user_id AND b.ts > a.ts
      JOIN e c ON c.user_id = a.user_id AND c.ts > b.ts AND c.ts <= a.ts + INTERVAL 24 HOURS
      WHERE a.event_type = 'view' AND b.event_type = 'click' AND c.event_type = 'purchase')
SELECT user_id, steps, CAST(started_at AS TIMESTAMP) AS started_at, CAST(reached_at AS TIMESTAMP) AS reached_at
FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY steps DESC, reached_at, started_at DESC) = 1
"""


def active_users_by_range(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct users of ``ranges`` (last_day, days); by default of the 1, 7 and 28 days up to every day."""
    users = events.DailyUsers(spark, new_run_dir(spark, "daily_users"))
    users.add(Inputs(spark, data_dir).events, 0)
    return users.distinct_users(users.every_day((1, 7, 28)) if ranges is None else ranges)
