"""Column expressions for the demand and customer metrics.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions import labels

DAYS_PER_YEAR = 365.25


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class DemandThresholds:
    """Cut-offs of the demand classifier.

    The defaults keep the published behaviour: the Smooth test uses 51 and 50
    while the other tests use the 1.32 / 0.49 cut-offs of Syntetos, Boylan and
    Croston.
    """

    smooth_adi: float = 51.0
    smooth_cv2: float = 50.0
    adi_cut: float = 1.32
    cv2_cut: float = 0.49


DEFAULT_THRESHOLDS = DemandThresholds()


def demand_class(
    adi: str | Column, cv2: str | Column, t: DemandThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """First rule that holds; a comparison with NULL never holds (-> Lumpy)."""
    a, c = _col(adi), _col(cv2)
    return (
        F.when((a < t.smooth_adi) & (c <= t.smooth_cv2), labels.SMOOTH)
        .when((a >= t.adi_cut) & (c < t.cv2_cut), labels.INTERMITTENT)
        .when((a < t.adi_cut) & (c >= t.cv2_cut), labels.ERRATIC)
        .otherwise(labels.LUMPY)
    )


@dataclass(frozen=True)
class BucketEdges:
    """Upper edges (inclusive, in days) of the first three interval buckets."""

    short: float = 30.0
    medium: float = 90.0
    long: float = 180.0


def interval_bucket(mean_gap: str | Column, e: BucketEdges = BucketEdges()) -> Column:
    """Bucket of a mean gap in days; a NULL gap (one order) is the last bucket."""
    g = _col(mean_gap)
    return (
        F.when(g <= e.short, labels.BUCKET_30)
        .when(g <= e.medium, labels.BUCKET_90)
        .when(g <= e.long, labels.BUCKET_180)
        .otherwise(labels.BUCKET_OVER)
    )


def fold_legacy_bucket(bucket: str | Column) -> Column:
    """Map older bucket spellings to the current labels, others unchanged."""
    b = _col(bucket)
    expr = None
    for old, new in labels.LEGACY_BUCKETS.items():
        expr = (F.when(b == old, new) if expr is None else expr.when(b == old, new))
    return expr.otherwise(b)


def purchase_frequency(order_count: str | Column, span_days: str | Column) -> Column:
    """Orders per year over the span, to 2 places; 0.0 unless the span is positive.

    Spark rounds a double half away from zero on its shortest decimal form.
    """
    n, s = _col(order_count), _col(span_days)
    freq = n.cast("double") / (s.cast("double") / F.lit(DAYS_PER_YEAR))
    return F.when(s > 0, F.round(freq, 2)).otherwise(F.lit(0.0))


def mean_gap(first_day: str | Column, last_day: str | Column, dated_rows: str | Column) -> Column:
    """Mean of the gaps between consecutive dates, by telescoping.

    The gaps of a sorted date sequence sum to ``last - first``, so their mean is
    ``(last - first) / (k - 1)`` with ``k`` dated rows; NULL when ``k < 2``.
    """
    k = _col(dated_rows)
    span = F.datediff(_col(last_day), _col(first_day)).cast("double")
    return F.when(k >= 2, span / (k - 1).cast("double"))
