"""Type-2 history (slowly changing dimension) transforms.

A history table holds one row per version of a keyed snapshot row plus three
validity columns: start, end (NULL while open) and a current flag. A version
is valid on ``[start, end)``.

Merges are pure DataFrame transforms that return the whole new history; the
caller publishes it (see ``curata.sources.sinks.publish_version``). Target and
source are brought together in one pass: both are unioned and a window keyed
on the business key sees, for every key, its target versions next to its
source row. That is a single shuffle of history plus snapshot, and each key's
window holds only that key's versions (one per load that changed it).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curata.operators.cleaning import latest_versions


class InvalidSnapshot(ValueError):
    """A snapshot has a NULL or repeated business key."""


@dataclass(frozen=True)
class Validity:
    """Names of the validity columns."""

    start: str = "_start_ts"
    end: str = "_end_ts"
    current: str = "is_current"

    @property
    def columns(self) -> list[str]:
        return [self.start, self.end, self.current]


DEFAULT_VALIDITY = Validity()


def _ts(value: dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


# --------------------------------------------------------------------------
# Snapshots
# --------------------------------------------------------------------------

def key_problems(snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL in some column or occur more than once."""
    counts = snapshot.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(
        (F.col("n_records") > 1) | _any([F.col(k).isNull() for k in keys])
    )


def validate_snapshot(snapshot: DataFrame, keys: list[str]) -> None:
    """Raise ``InvalidSnapshot`` when a key is NULL or repeated (one Spark job)."""
    bad = key_problems(snapshot, keys).limit(1).collect()
    if bad:
        raise InvalidSnapshot(f"snapshot key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


def open_versions(snapshot: DataFrame, as_of, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Snapshot rows as new open versions starting at ``as_of``."""
    return snapshot.withColumns(
        {
            v.start: _ts(as_of),
            v.end: F.lit(None).cast("timestamp"),
            v.current: F.lit(True),
        }
    )


def initial_load(
    snapshot: DataFrame, keys: list[str], as_of, v: Validity = DEFAULT_VALIDITY, validate: bool = True
) -> DataFrame:
    """A new history: every snapshot row starts at ``as_of``, open and current."""
    if validate:
        validate_snapshot(snapshot, keys)
    return open_versions(snapshot, as_of, v)


# --------------------------------------------------------------------------
# Merges
# --------------------------------------------------------------------------

_SRC = "_is_source"


def _split_current(target: DataFrame, v: Validity) -> tuple[DataFrame, DataFrame]:
    """(current rows, all other rows); a NULL flag counts as not current."""
    flag = F.coalesce(F.col(v.current), F.lit(False))
    return target.where(flag), target.where(~flag)


def _side_by_side(current_rows: DataFrame, source: DataFrame, keys, compare, v: Validity, cols):
    """Union current target rows and source rows; give every row its key's source values.

    Only current rows take part: closed versions pass through a merge
    unchanged, so they are not shuffled. Returns the union and the key window;
    per compared column ``c`` the union carries ``_src_c``.
    """
    src = open_versions(source.select(*keys, *compare), F.lit(None), v).select(*cols)
    u = current_rows.withColumn(_SRC, F.lit(False)).unionByName(src.withColumn(_SRC, F.lit(True)))
    by_key = Window.partitionBy(*keys)
    u = u.withColumn("_has_source", F.max(F.col(_SRC)).over(by_key))
    for c in compare:
        u = u.withColumn(f"_src_{c}", F.first(F.when(F.col(_SRC), F.col(c)), ignorenulls=True).over(by_key))
    return u, by_key


def merge_full(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    compare: list[str],
    as_of,
    v: Validity = DEFAULT_VALIDITY,
    validate: bool = True,
) -> DataFrame:
    """Completed type-2 merge, comparing null-safely.

    For each source key: if the target holds exactly one current row for it,
    equal on every compared column (NULL equals NULL), nothing changes.
    Otherwise every current row of the key is closed at ``as_of`` and the
    source row is opened at ``as_of``. Closed rows and keys missing from the
    source pass through. Afterwards every source key has exactly one current
    row equal to its source row, and merging the same source again is a no-op.
    Only current rows and the source are shuffled.
    """
    if validate:
        validate_snapshot(source, keys)
    cols = target.columns
    current_rows, other_rows = _split_current(target, v)
    u, by_key = _side_by_side(current_rows, source, keys, compare, v, cols)
    is_target = ~F.col(_SRC)
    same = _all([F.col(c).eqNullSafe(F.col(f"_src_{c}")) for c in compare])
    u = u.withColumn("_n_current", F.sum(is_target.cast("int")).over(by_key)).withColumn(
        "_n_same", F.sum((is_target & same).cast("int")).over(by_key)
    )
    unchanged = (F.col("_n_current") == 1) & (F.col("_n_same") == 1)
    close_it = is_target & F.col("_has_source") & ~unchanged
    keep = is_target | ~unchanged
    merged = u.where(keep).withColumns(
        {
            v.start: F.when(F.col(_SRC), _ts(as_of)).otherwise(F.col(v.start)),
            v.end: F.when(close_it, _ts(as_of)).otherwise(F.col(v.end)),
            v.current: F.when(close_it, F.lit(False)).otherwise(F.col(v.current)),
        }
    )
    return other_rows.unionByName(merged.select(*cols))


def merge_close_only(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    compare: list[str],
    as_of,
    v: Validity = DEFAULT_VALIDITY,
    validate: bool = True,
) -> DataFrame:
    """The merge as first written: close changed current rows, add only new keys.

    A current target row is closed when its key is in the source and some
    compared column is non-NULL on both sides and differs (a change to or from
    NULL is not seen). Source rows whose key appears in no target row at all
    are added as open versions. A changed key gets no successor, so it is left
    without a current row; that data loss is why ``merge_full`` exists.
    Current rows and the source meet in a keyed window; "never seen" is an
    anti join against the target's distinct keys.
    """
    if validate:
        validate_snapshot(source, keys)
    cols = target.columns
    current_rows, other_rows = _split_current(target, v)
    u, _ = _side_by_side(current_rows, source, keys, compare, v, cols)
    differs = _any(
        [
            F.col(c).isNotNull() & F.col(f"_src_{c}").isNotNull() & (F.col(c) != F.col(f"_src_{c}"))
            for c in compare
        ]
    )
    close_it = F.col("_has_source") & differs
    updated = u.where(~F.col(_SRC)).withColumns(
        {
            v.end: F.when(close_it, _ts(as_of)).otherwise(F.col(v.end)),
            v.current: F.when(close_it, F.lit(False)).otherwise(F.col(v.current)),
        }
    )
    seen = target.select(*keys).distinct()
    added = open_versions(
        source.select(*keys, *compare).join(seen, keys, "left_anti"), as_of, v
    )
    return other_rows.unionByName(updated.select(*cols)).unionByName(added.select(*cols))


# --------------------------------------------------------------------------
# Reading histories
# --------------------------------------------------------------------------

def roll_back(history: DataFrame, from_ts, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """``history`` as it stood before every load made at ``from_ts`` or later.

    Versions opened since are dropped, and those closed since are open and
    current again. Earlier damage stays. One scan, no shuffle.
    """
    t = _ts(from_ts)
    reopened = F.coalesce(F.col(v.end) >= t, F.lit(False))
    return history.where(F.col(v.start) < t).withColumns(
        {v.current: reopened | F.col(v.current), v.end: F.when(~reopened, F.col(v.end))}
    )


def change_feed(history: DataFrame, as_of, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Rows one load inserted and closed, with ``_change_type``.

    A row opened at ``as_of`` is an ``insert``. A row closed at ``as_of`` gives
    an ``update_preimage`` (as it was before: open and current) and an
    ``update_postimage`` (as stored). One scan, no shuffle.
    """
    t = _ts(as_of)
    kinds = F.array_compact(
        F.array(
            F.when(F.col(v.start) == t, F.lit("insert")),
            F.when(F.col(v.end) == t, F.lit("update_preimage")),
            F.when(F.col(v.end) == t, F.lit("update_postimage")),
        )
    )
    rows = history.where((F.col(v.start) == t) | (F.col(v.end) == t)).withColumn(
        "_change_type", F.explode(kinds)
    )
    pre = F.col("_change_type") == "update_preimage"
    return rows.withColumns(
        {
            v.end: F.when(pre, F.lit(None).cast("timestamp")).otherwise(F.col(v.end)),
            v.current: F.when(pre, F.lit(True)).otherwise(F.col(v.current)),
        }
    )


def valid_at(t, v: Validity = DEFAULT_VALIDITY) -> Column:
    """Condition: the version is valid at instant ``t`` (flag not consulted)."""
    ts = _ts(t)
    return (F.col(v.start) <= ts) & (F.col(v.end).isNull() | (ts < F.col(v.end)))


def as_of(history: DataFrame, t, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Versions valid at ``t``; damaged keys may give two rows or none."""
    return history.where(valid_at(t, v))


def current(history: DataFrame, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Rows flagged current, unchanged."""
    return history.where(F.col(v.current))


def state_at(value_col: str, t, v: Validity = DEFAULT_VALIDITY) -> Column:
    """Aggregate: the value of the key's latest-starting version valid at ``t``."""
    return F.max(F.when(valid_at(t, v), F.struct(F.col(v.start).alias("s"), F.col(value_col).alias("v"))))


def transitions(
    history: DataFrame,
    key: str,
    value_col: str,
    t1,
    t2,
    v: Validity = DEFAULT_VALIDITY,
    value_map=None,
) -> DataFrame:
    """Keys per (value at t1, value at t2), for keys valid at both instants.

    One grouped pass: each key keeps the latest-starting valid version at each
    instant. ``value_map`` (a column function) normalises values first.
    """
    h = history if value_map is None else history.withColumn(value_col, value_map(F.col(value_col)))
    per_key = h.groupBy(key).agg(
        state_at(value_col, t1, v).alias("_a"), state_at(value_col, t2, v).alias("_b")
    )
    return (
        per_key.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
        .groupBy(F.col("_a.v").alias("from_value"), F.col("_b.v").alias("to_value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def mix_by_load(history: DataFrame, key: str, value_col: str, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Keys per value as the history stood at each load instant.

    Load instants are the distinct start times. Where versions of a key overlap,
    the latest starting one counts. A key's versions fall into runs that overlap;
    a sound history has runs of one version. Each run becomes a few steps, at
    which one value gains the key and another loses it, and a running sum of
    these changes gives the keys per value. What is summed has one row per
    instant and value, however many keys the history has.
    """
    start, end = F.col(v.start), F.coalesce(v.end, F.lit("9999-12-31 23:59:59").cast("timestamp"))
    rows = history.select(F.col(key).alias("_key"), start.alias("s"), F.col(value_col).alias("v"), end.alias("e"))
    earlier = Window.partitionBy("_key").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("_key").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("s") >= F.max("e").over(earlier), F.lit(True)).cast("int")
    runs = (
        rows.where("s < e")
        .withColumn("_apart", apart)
        .withColumn("_run", F.sum("_apart").over(upto))
        .groupBy("_key", "_run")
        .agg(F.collect_set(F.struct("s", "v", "e")).alias("_versions"))
    )
    times = F.array_sort(F.array_distinct(F.concat("_versions.s", "_versions.e")))
    in_force = lambda t: F.array_max(F.filter("_versions", lambda x: (x["s"] <= t) & (t < x["e"])))
    steps = F.transform("_times", lambda t, i: F.struct(t.alias("s"), F.get("_times", i + 1).alias("e"), in_force(t)["v"].alias("v")))
    steps = runs.withColumn("_times", times).select(F.inline(steps)).where("e is not null")
    change = lambda t, n: F.struct(F.col(t).alias("load_ts"), F.lit(n).cast("long").alias("_change"))
    changes = steps.select("v", F.inline(F.array(change("s", 1), change("e", -1))))
    changes = changes.groupBy("load_ts", "v").agg(F.sum("_change").alias("_change"))

    values = history.agg(F.collect_set(F.struct(F.col(value_col).alias("v")))).scalar()
    instants = history.select(start.alias("load_ts")).where("load_ts is not null").distinct()
    asked = instants.withColumn("_values", values).select("load_ts", F.inline("_values"), F.lit(0).cast("long").alias("_change"), F.lit(True).alias("_asked"))
    told = asked.unionByName(changes.withColumn("_asked", F.lit(False)))
    so_far = Window.partitionBy("v").orderBy("load_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = told.withColumn("n", F.sum("_change").over(so_far)).where("_asked and n > 0")
    return counted.select("load_ts", F.col("v").alias(value_col), "n")


def valid_on(rows: DataFrame, history: DataFrame, key: str, date: str, history_key: str, columns: list[str], v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """For each distinct (``key``, ``date``) of ``rows``: ``columns`` of the version valid at that day's start in UTC.

    Of several valid versions the latest starting one counts; pairs without one
    are left out. Joining the result back on both columns spreads a key that
    many rows share over its days.
    """
    midnight = F.timestamp_micros(F.unix_date(date).cast("long") * 86_400_000_000)
    asked = rows.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(key, date).distinct()
    versions = history.select(F.col(history_key).alias(key), *dict.fromkeys([v.start, v.end, *columns]))
    version = F.max(F.struct(v.start, *[c for c in columns if c != v.start])).alias("_version")
    found = asked.join(versions, key).where(valid_at(midnight, v)).groupBy(key, date).agg(version)
    return found.select(key, date, *[F.col(f"_version.{c}").alias(c) for c in columns])


def from_deliveries(deliveries: DataFrame, key: str, arrival: str = "_ingested_at", batch: str = "_batch_id", v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """A history of rows that were delivered again whenever they changed.

    Of deliveries that arrive at the same instant the one of the greatest batch
    counts. One that repeats the values of the delivery before it opens no
    version; a return to earlier values does.
    """
    values = [c for c in deliveries.columns if c not in (key, arrival, batch)]
    by_key = Window.partitionBy(key).orderBy(arrival)
    content = F.struct(*values)
    rows = latest_versions(deliveries, [key, arrival], [batch])
    opened = rows.withColumn("_new", ~content.eqNullSafe(F.lag(content).over(by_key))).where("_new")
    end = F.lead(arrival).over(by_key)
    return opened.select(key, *values, F.col(arrival).alias(v.start), end.alias(v.end), end.isNull().alias(v.current))


def repair(history: DataFrame, key: str, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Every version, ending no later than the key's next one starts, with a flag that agrees with its end.

    A key whose last version is closed stays without a current row: only a new
    load knows its present values. Repairing twice changes nothing more.
    """
    following = F.lead(v.start).over(Window.partitionBy(key).orderBy(v.start))
    return history.withColumn(v.end, F.least(v.end, following)).withColumn(v.current, F.col(v.end).isNull())


def integrity_problems(history: DataFrame, key: str, v: Validity = DEFAULT_VALIDITY) -> DataFrame:
    """Keys that break the type-2 rules, one row per (key, problem) with a row count.

    Problems: ``no_current``, ``many_current``, ``overlap`` (rows whose
    ``[start, end)`` intersects another row's; NULL end is open) and
    ``flag_mismatch`` (current with an end, or not current without one).
    Overlaps are found in one sorted pass per key: a row overlaps an earlier
    one when it starts before the running maximum end of the rows before it,
    and a later one when the earliest later start of a non-empty row precedes
    its end. No pairs are formed.
    """
    s, e = F.col(v.start), F.col(v.end)
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    end_or_far = F.coalesce(e, far)
    nonempty = s < end_or_far
    # Ties are broken the same way in both directions, so the reversed order
    # mirrors the forward one exactly.
    tie = F.xxhash64(*[F.col(c) for c in history.columns])
    forward = [s.asc(), end_or_far.asc(), F.col(v.current).asc(), tie.asc()]
    backward = [s.desc(), end_or_far.desc(), F.col(v.current).desc(), tie.desc()]
    before = Window.partitionBy(key).orderBy(*forward).rowsBetween(Window.unboundedPreceding, -1)
    # Rows after the current one, as a running frame over the reversed order
    # (one pass per key, however many versions it has).
    after = Window.partitionBy(key).orderBy(*backward).rowsBetween(Window.unboundedPreceding, -1)
    prior_end = F.max(F.when(nonempty, end_or_far)).over(before)
    next_start = F.min(F.when(nonempty, s)).over(after)
    overlaps = nonempty & ((s < prior_end) | (next_start < end_or_far))
    mismatch = (F.col(v.current) & e.isNotNull()) | (~F.col(v.current) & e.isNull())
    flagged = history.select(
        key,
        F.col(v.current).cast("int").alias("_cur"),
        F.coalesce(overlaps, F.lit(False)).cast("int").alias("_ovl"),
        F.coalesce(mismatch, F.lit(False)).cast("int").alias("_mm"),
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_cur").alias("_cur"),
        F.sum("_ovl").alias("_ovl"),
        F.sum("_mm").alias("_mm"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_cur") == 0, F.struct(F.lit("no_current").alias("problem"), F.col("_rows").alias("rows"))),
            F.when(F.col("_cur") > 1, F.struct(F.lit("many_current").alias("problem"), F.col("_cur").cast("bigint").alias("rows"))),
            F.when(F.col("_ovl") > 0, F.struct(F.lit("overlap").alias("problem"), F.col("_ovl").cast("bigint").alias("rows"))),
            F.when(F.col("_mm") > 0, F.struct(F.lit("flag_mismatch").alias("problem"), F.col("_mm").cast("bigint").alias("rows"))),
        )
    )
    return per_key.select(F.col(key).alias("key"), F.explode(problems).alias("_p")).select(
        "key", "_p.problem", "_p.rows"
    )


def fold_loads(
    target: DataFrame,
    loads: DataFrame,
    keys: list[str],
    compare: list[str],
    load_col: str = "_load_ts",
    v: Validity = DEFAULT_VALIDITY,
) -> DataFrame:
    """Apply a sequence of completed-merge loads to ``target`` in instant order, in one pass.

    ``loads`` holds snapshot rows tagged with their load instant (``load_col``);
    a key absent from a load is left as it is by that load, exactly as
    ``merge_full`` leaves keys missing from its source. Because a merge treats
    every key on its own, applying the loads one after the other equals
    folding each key's rows in instant order: a load opens a new version when
    the key's values differ (null-safely) from the version in force, or when
    the target holds other than exactly one current row before the key's first
    load. The window per key holds its current rows and one row per load, so
    it stays small however many keys there are.
    """
    cols = target.columns
    current_rows, other_rows = _split_current(target, v)
    cur = current_rows.withColumn("_from_target", F.lit(True)).withColumn(
        load_col, F.lit(None).cast("timestamp")
    )
    src = loads.select(*keys, *compare, load_col).withColumns(
        {v.start: F.lit(None).cast("timestamp"), v.end: F.lit(None).cast("timestamp"), v.current: F.lit(True)}
    ).withColumn("_from_target", F.lit(False))
    u = cur.select(*cols, load_col, "_from_target").unionByName(src.select(*cols, load_col, "_from_target"))
    order = Window.partitionBy(*keys).orderBy(F.col(load_col).asc_nulls_first(), F.col(v.start).asc_nulls_first())
    whole = Window.partitionBy(*keys)
    # Rows after the current one, as a running frame over the reversed order
    # (one pass, where a frame ending at "unbounded following" is re-evaluated per row).
    after = Window.partitionBy(*keys).orderBy(
        F.col(load_col).desc_nulls_last(), F.col(v.start).desc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, -1)
    same_as_prev = _all([F.col(c).eqNullSafe(F.lag(c).over(order)) for c in compare])
    n_current = F.sum(F.col("_from_target").cast("int")).over(whole)
    first_load = F.lag("_from_target").over(order).isNull() | F.lag("_from_target").over(order)
    unchanged = F.when(first_load, (n_current == 1) & F.coalesce(same_as_prev, F.lit(False))).otherwise(
        F.coalesce(same_as_prev, F.lit(False))
    )
    flagged = u.withColumn(
        "_opens", ~F.col("_from_target") & ~unchanged
    )
    flagged = flagged.withColumn(
        "_next_open", F.min(F.when(F.col("_opens"), F.col(load_col))).over(after)
    ).withColumn("_first_open", F.min(F.when(F.col("_opens"), F.col(load_col))).over(whole))
    # One pass: target current rows are closed at the key's first opening
    # load (if any); each opening load becomes a version ending at the next.
    from_target = F.col("_from_target")
    updated = flagged.where(from_target | F.col("_opens")).withColumns(
        {
            v.start: F.when(from_target, F.col(v.start)).otherwise(F.col(load_col)),
            v.end: F.when(from_target, F.coalesce(F.col("_first_open"), F.col(v.end))).otherwise(
                F.col("_next_open")
            ),
            v.current: F.when(from_target, F.col("_first_open").isNull() & F.col(v.current)).otherwise(
                F.col("_next_open").isNull()
            ),
        }
    )
    return other_rows.unionByName(updated.select(*cols))
