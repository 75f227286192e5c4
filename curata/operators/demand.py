"""Product demand: calendars, daily demand, demand statistics and classes.

A product's demand series is its shipped quantity per calendar day over a
calendar window, zeros included. The statistics of that series are computed
in closed form from the days that have demand, so the products x days grid is
never built unless a caller asks for it (``part_daily_grid``):

with ``n`` calendar days and, over the in-window daily totals, ``z`` days with
quantity > 0, ``S1 = sum q`` and ``S2 = sum q^2``::

    ADI     = n / z
    avg_qty = S1 / n
    cv2     = n (n S2 - S1^2) / ((n - 1) S1^2)      (sample variance / mean^2)

S1 and S2 are exact decimal sums; the ratios are taken in double at the end.

The calendar window is a small value (first and last day) computed by one
global aggregate over the order dates. Its bounds enter the plans as
literals, so the ship-date range is pushed into the Parquet scan and the
order dates are scanned once, not once per use of a bound.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.functions.dates import calendar_date, day_index
from curata.functions.metrics import DEFAULT_THRESHOLDS, DemandThresholds, demand_class

QTY_TYPE = "decimal(25,2)"


# --------------------------------------------------------------------------
# Calendars
# --------------------------------------------------------------------------

def order_date_bounds(orders: DataFrame, date_col: str = "o_orderdate") -> DataFrame:
    """One row: the first and last calendar date of the orders (NULLs ignored)."""
    d = calendar_date(date_col)
    return orders.agg(F.min(d).alias("min_day"), F.max(d).alias("max_day"))


@dataclass(frozen=True)
class CalendarWindow:
    """Days ``start`` to ``end`` inclusive; empty when a bound is missing or end < start."""

    start: dt.date | None
    end: dt.date | None

    @property
    def days(self) -> int:
        if self.start is None or self.end is None or self.end < self.start:
            return 0
        return (self.end - self.start).days + 1

    @property
    def empty(self) -> bool:
        return self.days == 0


def _first_last(orders: DataFrame, date_col: str) -> tuple[dt.date | None, dt.date | None]:
    row = order_date_bounds(orders, date_col).first()
    return row["min_day"], row["max_day"]


def full_window(orders: DataFrame, date_col: str = "o_orderdate") -> CalendarWindow:
    """Calendar from the first to the last order date (one aggregate job)."""
    return CalendarWindow(*_first_last(orders, date_col))


def capped_window(
    orders: DataFrame,
    end_date: dt.date | str | None = None,
    days_after_start: int = 4,
    date_col: str = "o_orderdate",
) -> CalendarWindow:
    """Calendar from the first order date to ``end_date``.

    ``end_date`` defaults to the first order date plus ``days_after_start``
    days; it may lie after the last order date.
    """
    first, _ = _first_last(orders, date_col)
    if first is None:
        return CalendarWindow(None, None)
    if end_date is None:
        end = first + dt.timedelta(days=days_after_start)
    else:
        end = dt.date.fromisoformat(end_date) if isinstance(end_date, str) else end_date
    return CalendarWindow(first, end)


def days_between(start: Column, end: Column) -> Column:
    """Dates from ``start`` to ``end`` inclusive; empty (never backwards) if end < start."""
    return F.when(end >= start, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def calendar(spark: SparkSession, window: CalendarWindow) -> DataFrame:
    """One row per date of the window: ``cal_date`` (generated in parallel by ``range``)."""
    start = F.lit(window.start) if window.start else F.lit(None).cast("date")
    return spark.range(window.days).select(F.date_add(start, F.col("id").cast("int")).alias("cal_date"))


# --------------------------------------------------------------------------
# Daily demand
# --------------------------------------------------------------------------

def daily_part_qty(lines: DataFrame) -> DataFrame:
    """Quantity per product and ship date over all lines (NULL keys are groups).

    Partial aggregation before the shuffle keeps a hot product cheap: each map
    task sends at most one row per (product, day).
    """
    return lines.groupBy(
        F.col("l_partkey"), calendar_date("l_shipdate").alias("l_shipdate")
    ).agg(F.sum("l_quantity").cast(QTY_TYPE).alias("qty"))


def _in_window(lines: DataFrame, window: CalendarWindow) -> DataFrame:
    """Lines with a known product shipped inside the window, as (partkey, date, qty).

    The bounds are literals compared with the stored timestamp, so the range
    filter is pushed into the Parquet scan (row groups outside it are skipped).
    """
    if window.empty:
        return lines.where(F.lit(False)).select(
            F.col("l_partkey").alias("partkey"),
            calendar_date("l_shipdate").alias("date"),
            F.col("l_quantity").alias("qty"),
        )
    # Dates cast to timestamp_ntz are midnights in no time zone, whatever the session's.
    lo = F.lit(window.start).cast("timestamp_ntz")
    hi = F.lit(window.end + dt.timedelta(days=1)).cast("timestamp_ntz")
    return lines.where(
        F.col("l_partkey").isNotNull() & (F.col("l_shipdate") >= lo) & (F.col("l_shipdate") < hi)
    ).select(
        F.col("l_partkey").alias("partkey"),
        calendar_date("l_shipdate").alias("date"),
        F.col("l_quantity").alias("qty"),
    )


def daily_demand(lines: DataFrame, window: CalendarWindow) -> DataFrame:
    """Sparse daily totals inside the window: (partkey, date, qty)."""
    return (
        _in_window(lines, window)
        .groupBy("partkey", "date")
        .agg(F.sum("qty").cast(QTY_TYPE).alias("qty"))
    )


def part_daily_grid(products: DataFrame, lines: DataFrame, window: CalendarWindow) -> DataFrame:
    """Zero-filled series: one row per product and calendar day.

    Each product's sparse daily totals are gathered into one map (at most one
    entry per calendar day, however hot the product), the maps meet the
    products one row per product, and only then is each product's series
    generated from the window bounds. The products x days rows are produced
    in the last stage and never shuffled.
    """
    start, end = _date_lits(window)
    by_product = daily_demand(lines, window).groupBy("partkey").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "qty"))).alias("_days")
    )
    base = _products(products, window)
    joined = base.join(by_product, "partkey", "left")
    series = joined.select("partkey", "_days", F.explode(days_between(start, end)).alias("date"))
    return series.select(
        "partkey",
        "date",
        F.coalesce(F.try_element_at(F.col("_days"), F.col("date")), F.lit(0).cast(QTY_TYPE)).cast(QTY_TYPE).alias("qty"),
    )


# --------------------------------------------------------------------------
# Statistics and classes
# --------------------------------------------------------------------------

def _moments(daily: DataFrame, *keys: str) -> DataFrame:
    """Exact moments of the daily totals per key: z, S1, S2."""
    return daily.groupBy(*keys).agg(
        F.count_if(F.col("qty") > 0).alias("nonzero_days"),
        F.sum("qty").alias("s1"),
        F.sum(F.col("qty") * F.col("qty")).alias("s2"),
    )


def _stats_columns(n: Column) -> dict[str, Column]:
    """cv2 and avg_qty from the moments and the series length ``n``."""
    s1 = F.coalesce(F.col("s1"), F.lit(0))
    s2 = F.coalesce(F.col("s2"), F.lit(0))
    num = (n * (n * s2 - s1 * s1)).cast("double")
    den = ((n - 1) * s1 * s1).cast("double")
    avg = s1.cast("double") / n.cast("double")
    cv2 = F.when((s1 != 0) & (n > 1), num / den)
    return {"cv2": cv2, "avg_qty": avg}


def _date_lits(window: CalendarWindow) -> tuple[Column, Column]:
    def lit(d):
        return F.lit(d) if d is not None else F.lit(None).cast("date")

    return lit(window.start), lit(window.end)


def _products(products: DataFrame, window: CalendarWindow, carry=()) -> DataFrame:
    base = products.select(F.col("p_partkey").alias("partkey"), *carry)
    return base.where(F.lit(False)) if window.empty else base


def demand_stats(products: DataFrame, lines: DataFrame, window: CalendarWindow, carry=()) -> DataFrame:
    """Per product: total_days, nonzero_days, cv2, avg_qty of its zero-filled series.

    Empty when the window is empty. ``carry`` names product columns to keep.
    """
    n = F.lit(window.days).cast("bigint")
    moments = _moments(daily_demand(lines, window), "partkey")
    base = _products(products, window, carry)
    stats = base.join(moments, "partkey", "left")
    cols = _stats_columns(n)
    return stats.select(
        "partkey",
        n.cast("bigint").alias("total_days"),
        F.coalesce(F.col("nonzero_days"), F.lit(0)).cast("bigint").alias("nonzero_days"),
        cols["cv2"].alias("cv2"),
        cols["avg_qty"].alias("avg_qty"),
        *carry,
    )


def with_classes(stats: DataFrame, thresholds: DemandThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """ADI and demand class from ``total_days``/``nonzero_days``/``cv2``."""
    adi = F.when(
        F.col("nonzero_days") > 0,
        F.col("total_days").cast("double") / F.col("nonzero_days").cast("double"),
    )
    return stats.withColumn("ADI", adi).withColumn(
        "demand_class", demand_class("ADI", "cv2", thresholds)
    )


def product_metrics(
    products: DataFrame,
    lines: DataFrame,
    window: CalendarWindow,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
    carry=(),
) -> DataFrame:
    """Per product: ADI, cv2, avg_qty and demand_class over the window (plus ``carry``)."""
    return with_classes(demand_stats(products, lines, window, carry), thresholds).select(
        "partkey", "ADI", "cv2", "avg_qty", "demand_class", *carry
    )


def classify(
    df: DataFrame,
    adi_col: str = "ADI",
    cv2_col: str = "cv2",
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
    out_col: str = "demand_class",
) -> DataFrame:
    """Add (or replace) the demand class computed from ADI and cv2."""
    return df.withColumn(out_col, demand_class(adi_col, cv2_col, thresholds))


def quarter_starts(window: CalendarWindow) -> list[dt.date]:
    """First days of the calendar quarters that contain a day of the window."""
    if window.empty:
        return []
    q = dt.date(window.start.year, 3 * ((window.start.month - 1) // 3) + 1, 1)
    out = []
    while q <= window.end:
        out.append(q)
        q = dt.date(q.year + (q.month == 10), (q.month + 2) % 12 + 1, 1)
    return out


def product_metrics_by_quarter(
    products: DataFrame,
    lines: DataFrame,
    window: CalendarWindow,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Metrics per product and calendar quarter, each quarter clipped to the window.

    One row per product and quarter that contains a calendar date. The
    quarters (a few per year of order history) are generated per product row.
    """
    start, end = _date_lits(window)
    quarters = F.array(*[F.lit(q) for q in quarter_starts(window)]).cast("array<date>")
    daily = daily_demand(lines, window).withColumn("quarter_start", F.trunc("date", "quarter"))
    moments = _moments(daily, "partkey", "quarter_start")
    # One row per product carries its quarters' moments; the product x quarter
    # rows are generated after the join instead of being shuffled into it.
    by_product = moments.groupBy("partkey").agg(
        F.map_from_entries(
            F.collect_list(F.struct("quarter_start", F.struct("nonzero_days", "s1", "s2")))
        ).alias("_q")
    )
    grid = _products(products, window).join(by_product, "partkey", "left").select(
        "partkey", "_q", F.explode(quarters).alias("quarter_start")
    )
    found = F.try_element_at(F.col("_q"), F.col("quarter_start"))
    q_end = F.date_sub(F.add_months(F.col("quarter_start"), 3), 1)
    n = F.datediff(F.least(q_end, end), F.greatest(F.col("quarter_start"), start)) + 1
    stats = grid.select(
        "partkey",
        "quarter_start",
        found["nonzero_days"].alias("nonzero_days"),
        found["s1"].alias("s1"),
        found["s2"].alias("s2"),
    ).withColumn("total_days", n)
    cols = _stats_columns(F.col("total_days"))
    stats = stats.select(
        "quarter_start",
        "partkey",
        "total_days",
        F.coalesce(F.col("nonzero_days"), F.lit(0)).alias("nonzero_days"),
        cols["cv2"].alias("cv2"),
        cols["avg_qty"].alias("avg_qty"),
    )
    return with_classes(stats, thresholds).select(
        "quarter_start", "partkey", "ADI", "cv2", "avg_qty", "demand_class"
    )


# --------------------------------------------------------------------------
# Forecasts
# --------------------------------------------------------------------------

def ses_forecast(products: DataFrame, lines: DataFrame, window: CalendarWindow, alpha: float = 0.1) -> DataFrame:
    """Next-day forecast by simple exponential smoothing of the zero-filled series.

    With ``L_1 = q_1`` and ``L_t = a q_t + (1 - a) L_(t-1)``, the last level is
    ``sum_t w_t q_t`` with ``w_1 = (1 - a)^(n-1)`` and ``w_t = a (1 - a)^(n-t)``.
    Zero days add nothing, so the sum runs over the sparse daily totals.
    """
    start, _ = _date_lits(window)
    n = F.lit(window.days)
    t = day_index("date", start)
    decay = F.lit(1.0 - alpha)
    weight = F.when(t == 1, F.pow(decay, n - 1)).otherwise(F.lit(alpha) * F.pow(decay, n - t))
    contrib = daily_demand(lines, window).groupBy("partkey").agg(
        F.sum(weight * F.col("qty").cast("double")).alias("forecast")
    )
    base = _products(products, window)
    return base.join(contrib, "partkey", "left").select(
        "partkey", F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast")
    )


def croston_forecast(products: DataFrame, lines: DataFrame, window: CalendarWindow, alpha: float = 0.1) -> DataFrame:
    """Croston's method: smoothed demand size over smoothed demand interval.

    Over the demand days ``t_1 < ... < t_K`` (quantity > 0) the smoothing
    recursions unroll to weighted sums: the k-th term has weight
    ``a (1 - a)^(K-k)`` and the first ``(1 - a)^(K-1)``; sizes are ``q_(t_k)``
    and intervals ``t_k - t_(k-1)`` (``t_1`` for the first). A product's demand
    days are bounded by the calendar length, so the per-product window is small
    however hot the product.
    """
    start, _ = _date_lits(window)
    demand_days = daily_demand(lines, window).where(F.col("qty") > 0).withColumn(
        "t", day_index("date", start)
    )
    asc = Window.partitionBy("partkey").orderBy("t")
    desc = Window.partitionBy("partkey").orderBy(F.col("t").desc())
    decay = F.lit(1.0 - alpha)
    ranked = (
        demand_days.withColumn("k", F.row_number().over(asc))
        .withColumn("interval", (F.col("t") - F.lag("t").over(asc)).cast("double"))
        .withColumn("from_last", F.row_number().over(desc) - 1)
    )
    first = F.col("k") == 1
    weight = F.when(first, F.pow(decay, F.col("from_last"))).otherwise(
        F.lit(alpha) * F.pow(decay, F.col("from_last"))
    )
    size = F.col("qty").cast("double")
    gap = F.when(first, F.col("t").cast("double")).otherwise(F.col("interval"))
    smoothed = ranked.groupBy("partkey").agg(
        F.sum(weight * size).alias("demand_size"), F.sum(weight * gap).alias("demand_interval")
    )
    base = _products(products, window)
    return base.join(smoothed, "partkey", "left").select(
        "partkey",
        "demand_size",
        "demand_interval",
        F.coalesce(F.col("demand_size") / F.col("demand_interval"), F.lit(0.0)).alias("forecast"),
    )


def forecast_backtest(products: DataFrame, lines: DataFrame, window: CalendarWindow, holdout: int = 90, alpha: float = 0.1) -> DataFrame:
    """Both forecasts from all but the last ``holdout`` days, and their errors on those days.

    Per product: its class and forecasts as they stood before the test days, the
    mean squared error of each over all test days (days without demand included),
    and which is better. A calendar without training days gives no rows.
    """
    if window.days <= holdout:
        window = CalendarWindow(None, None)
        training = test = window
    else:
        cut = window.end - dt.timedelta(days=holdout)
        training, test = CalendarWindow(window.start, cut), CalendarWindow(cut + dt.timedelta(days=1), window.end)
    # At most one quantity for each test day.
    sold = daily_demand(lines, test).groupBy("partkey").agg(F.sort_array(F.collect_list(F.col("qty").cast("double"))).alias("sold"))

    def error(forecast: str) -> Column:
        f = F.col(forecast)
        days = F.coalesce("sold", F.array().cast("array<double>"))
        squares = F.aggregate(days, F.lit(0.0), lambda total, q: total + (q - f) * (q - f))
        return (squares + (holdout - F.size(days)) * f * f) / holdout

    rows = (
        product_metrics(products, lines, training).select("partkey", "demand_class")
        .join(ses_forecast(products, lines, training, alpha).withColumnRenamed("forecast", "ses_forecast"), "partkey")
        .join(croston_forecast(products, lines, training, alpha).select("partkey", F.col("forecast").alias("croston_forecast")), "partkey")
        .join(sold, "partkey", "left")
        .withColumns({"ses_mse": error("ses_forecast"), "croston_mse": error("croston_forecast")})
    )
    better = F.when(F.col("croston_mse") < F.col("ses_mse") * (1 - 1e-9), "croston").otherwise("ses")
    return rows.select("partkey", "demand_class", "ses_forecast", "croston_forecast", "ses_mse", "croston_mse", better.alias("better"))
