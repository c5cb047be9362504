"""Point-in-time operators: spines, timelines, forward fill, as-of joins and rolling frames.

Every window here is partitioned by customer and runs over tables that hold at most
one row per customer and date, so a window partition is bounded by the number of
calendar dates in the data, not by how many loans a customer has. Wide ledger rows
meet the per-date features only through an equi-join on ``(customer, date)``, which
Spark's adaptive execution can split when one customer is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpit import defaults as D

_TAG = "_pit_tag"
# Rows without values only mark their date; they go before values are carried forward.
_DATE_ROW = -1
# Same-day rows sort before the rows that look them up, so same-day data is visible.
_SOURCE_ROW = 0
_LOOKUP_ROW = 1


def build_spine(df: DataFrame, keys=D.KEY) -> DataFrame:
    """Distinct customer-dates of a fact table."""
    return df.select(*keys).distinct()


def build_timeline(frames, keys=D.KEY) -> DataFrame:
    """Distinct union of the key columns of several tables."""
    parts = [f.select(*keys) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _fill_window(by, on) -> Window:
    return (Window.partitionBy(by).orderBy(F.col(on), F.col(_TAG))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def forward_fill(df: DataFrame, by: str = D.CUSTOMER, on: str = D.DATE, cols=None) -> DataFrame:
    """Carry each column's last non-null value forward along ``on`` within ``by``."""
    cols = [c for c in (cols or df.columns) if c not in (by, on)]
    w = (Window.partitionBy(by).orderBy(on)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def asof_keys(keys: DataFrame, sources, by: str = D.CUSTOMER, on: str = D.DATE) -> DataFrame:
    """Per-column as-of lookup for distinct ``(by, on)`` keys.

    ``sources`` is a list of DataFrames keyed by ``(by, on)``, ideally one row per key.
    For each key and each source column: the last non-null value among that customer's
    source rows dated at or before the key's date (same day visible), else null. Columns
    fill independently, so one result row may mix snapshots. Nothing expires.

    Planned as one tagged union and one window; no join.
    """
    value_cols = []
    parts = [keys.select(by, on).withColumn(_TAG, F.lit(_LOOKUP_ROW))]
    for s in sources:
        cols = [c for c in s.columns if c not in (by, on)]
        clash = set(cols) & set(value_cols)
        if clash:
            raise ValueError(f"as-of sources share columns {sorted(clash)}")
        value_cols += cols
        parts.append(s.select(by, on, *cols).withColumn(_TAG, F.lit(_SOURCE_ROW)))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    w = _fill_window(by, on)
    return (
        u.select(by, on, _TAG, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in value_cols])
        .where(F.col(_TAG) == _LOOKUP_ROW)
        .drop(_TAG)
    )


def asof_join(spine: DataFrame, right: DataFrame, by: str = D.CUSTOMER, on: str = D.DATE,
              how: str = "left") -> DataFrame:
    """Backward, inclusive as-of join, column by column, with no expiry.

    The lookup runs once per distinct spine key; the result is joined back to every
    spine row, so several loans on one customer-date all keep their row.
    """
    looked_up = asof_keys(build_spine(spine, (by, on)), [right], by, on)
    return spine.join(looked_up, [by, on], how)


def rolling_columns(cols, days: int = D.ROLLING_DAYS) -> list[str]:
    """Output names of the rolling sum and mean of each column, in pairs."""
    return [n for c in cols for n in (f"{c}_sum_{days}d", f"{c}_avg_{days}d")]


def _trailing(function: str, column: str, by: str, on: str, days: int) -> Column:
    # Written in SQL, where a frame of days can be ordered by the date itself: rows already sorted by it aren't sorted again.
    return F.expr(f"{function}(`{column}`) OVER (PARTITION BY `{by}` ORDER BY `{on}` RANGE BETWEEN {days} PRECEDING AND CURRENT ROW)")


def rolling_aggregates(df: DataFrame, by: str = D.CUSTOMER, on: str = D.DATE, cols=D.ACTIVITY_COLUMNS,
                       days: int = D.ROLLING_DAYS) -> DataFrame:
    """Trailing sum and mean of each column over ``[on - days, on]``, both ends included.

    The mean is over the non-null observations in the frame, not per day; a frame with
    no values gives null. All 2 × len(cols) aggregates share one window.
    """
    aggs = []
    for c in cols:
        aggs += [_trailing(f, c, by, on, days).alias(f"{c}_{f}_{days}d") for f in ("sum", "avg")]
    return df.select(by, on, *aggs)


def anchored(events: DataFrame, anchors: DataFrame, by: str = D.CUSTOMER, on: str = D.DATE) -> DataFrame:
    """Event rows whose ``(by, on)`` is among the anchor keys."""
    return events.join(anchors.select(by, on), [by, on], "left_semi")


def asof_rolling_join(spine: DataFrame, events: DataFrame, by: str = D.CUSTOMER, on: str = D.DATE,
                      cols=D.ACTIVITY_COLUMNS, days: int = D.ROLLING_DAYS, anchors=None,
                      fill=0.0) -> DataFrame:
    """Attach the latest rolling aggregates at or before each spine date.

    The aggregates are computed at event dates. With ``anchors=None`` any event date
    counts; with an anchor table only events dated exactly on an anchor key can be
    picked, though every event still counts inside the windows. Keys with no history
    get ``fill``.
    """
    names = rolling_columns(cols, days)
    keys = build_spine(spine, (by, on))
    if anchors is None:
        # Any event date counts: the rolling frame and the as-of fill share one shuffle.
        looked_up = point_in_time_features(keys, None, events, by, on, cols, days, anchor_on_timeline=False)
    else:
        rolled = anchored(rolling_aggregates(events, by, on, cols, days), anchors, by, on)
        looked_up = asof_keys(keys, [rolled], by, on)
    if fill is not None:
        looked_up = looked_up.withColumns({n: F.coalesce(F.col(n), F.lit(fill)) for n in names})
    return spine.join(looked_up, [by, on], "left")


def temporal_split(df: DataFrame, cutoff=D.OOT_CUTOFF, on: str = D.DATE,
                   column: str = "dataset_split") -> DataFrame:
    """Tag rows ``OOT`` on or after ``cutoff``, else ``Train``."""
    return df.withColumn(column, split_tag(on, cutoff))


def split_tag(on, cutoff=D.OOT_CUTOFF) -> Column:
    """``'OOT'`` when the date is on or after ``cutoff``, else ``'Train'``."""
    import datetime as _dt

    if isinstance(cutoff, str):
        cutoff = _dt.date.fromisoformat(cutoff)
    c = F.col(on) if isinstance(on, str) else on
    return F.when(c >= F.lit(cutoff), "OOT").otherwise("Train")


def rolling_means(df: DataFrame, cols=D.ACTIVITY_COLUMNS, days: int = D.ROLLING_DAYS) -> DataFrame:
    """Replace the observation counts of ``point_in_time_features(..., counts=True)`` by the means."""
    means = {f"{c}_avg_{days}d": F.col(f"{c}_sum_{days}d") / F.col(_observed(c)) for c in cols}
    return df.withColumns(means).drop(*[_observed(c) for c in cols])


def _observed(column: str) -> str:
    return f"_observed_{column}"


def point_in_time_features(keys: DataFrame, profile: DataFrame | None, events: DataFrame,
                           by: str = D.CUSTOMER, on: str = D.DATE, cols=D.ACTIVITY_COLUMNS,
                           days: int = D.ROLLING_DAYS, anchor_on_timeline: bool = True,
                           timeline: DataFrame | None = None, counts: bool = False) -> DataFrame:
    """Profile as-of values and anchored rolling aggregates for distinct keys, in one pass.

    Every row is shuffled by customer once. The rolling frame runs over the event rows alone; they
    then meet the keys and profile rows, where one sort by date serves a flag telling which event
    dates fall on the timeline (keys, profile dates and those of ``timeline``) and the as-of fill.
    With ``anchor_on_timeline`` an event's aggregates can only be picked up when its date is on
    the timeline, which is how the stored feature store behaves; otherwise any event date counts.
    ``timeline`` may repeat its dates.
    Rolling columns with no history are left null.

    With ``counts`` each rolling mean is left as its number of observations, which takes far less
    room in a later shuffle; ``rolling_means`` then completes the rows.
    """
    pcols = [] if profile is None else [c for c in profile.columns if c not in (by, on)]
    rolled = [n for c in cols for n in (f"{c}_sum_{days}d", _observed(c))]
    # Values are packed by source, so that a row of one source has no room for those of the other.
    parts = [keys.select(by, on, F.lit(_LOOKUP_ROW).alias(_TAG), F.lit(False).alias("_event"))]
    if pcols:
        parts.append(profile.select(by, on, F.lit(_SOURCE_ROW).alias(_TAG), F.lit(False).alias("_event"),
                                    F.struct(*pcols).alias("_profile")))
    dated = parts[0]
    for p in parts[1:]:
        dated = dated.unionByName(p, allowMissingColumns=True)

    sums = []
    for c in cols:
        sums += [_trailing("sum", c, by, on, days).alias(f"{c}_sum_{days}d"), _trailing("count", c, by, on, days).alias(_observed(c))]
    ev = events.select(by, on, *sums).select(
        by, on, F.lit(_SOURCE_ROW).alias(_TAG), F.lit(True).alias("_event"),
        F.struct(*[x for c in cols for x in (f"{c}_sum_{days}d", F.nullif(_observed(c), F.lit(0)).alias(_observed(c)))]).alias("_rolled"))

    # All sides are partitioned by customer, which the union keeps.
    u = dated.repartition(by)
    if timeline is not None:
        # Repeated dates are dropped before the shuffle; a customer has no more than the calendar has.
        dates = timeline.groupBy(by).agg(F.collect_set(on).alias(on)).select(by, F.explode(on).alias(on))
        u = u.unionByName(dates.select(by, on, F.lit(_DATE_ROW).alias(_TAG), F.lit(False).alias("_event")), allowMissingColumns=True)
    u = u.unionByName(ev, allowMissingColumns=True).sortWithinPartitions(by, on, _TAG)
    if anchor_on_timeline:
        on_timeline = F.bool_or(~F.col("_event")).over(Window.partitionBy(by, on))
        u = u.withColumn("_on_timeline", on_timeline).where("_on_timeline")
    u = u.where(F.col(_TAG) != _DATE_ROW)
    w = _fill_window(by, on)
    out = (
        u.select(by, on, _TAG, *[F.last(F.col("_profile")[c], ignorenulls=True).over(w).alias(c) for c in pcols],
                 *[F.last(F.col("_rolled")[c], ignorenulls=True).over(w).alias(c) for c in rolled])
        .where(F.col(_TAG) == _LOOKUP_ROW)
        .drop(_TAG)
    )
    return out if counts else rolling_means(out, cols, days).select(by, on, *pcols, *rolling_columns(cols, days))
