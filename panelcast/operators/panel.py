"""Generic panel operators for irregular time series keyed by (entity, date).

The central piece is :func:`entity_scan`, which computes "previous row" and
"last non-null value so far" per entity in date order.  A plain
``Window.partitionBy(entity)`` puts every row of an entity into one task, so a
single hot entity (one company holding a third of all rows) would serialise
the whole job.  ``entity_scan`` scans segments of similar size instead:

1. The rows are sorted by entity and date over range partitions and written
   once.  Each partition is a segment; a large entity spans several, even if
   all its rows have one date.
2. An aggregation finds each entity's last values in each segment.  Where an
   entity goes on in a later segment, they are carried there as two extra rows
   ahead of the segment's own.  An entity that spans n segments has n - 1 such
   pairs, so all together they are fewer than the segments.
3. One window over (segment, entity) then finishes the scan, and the extra rows
   are dropped.

The result equals the plain window on every row.  Ties between rows with equal
dates are broken by the caller's tie-break columns, so that every run orders
them the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import build_date
from panelcast.sources.tables import stage

_PLACE = "__place"
_SEGMENT = "__segment"
# Places of the carried rows, ahead of all others.
_LAST_KNOWN, _LAST_ROW = -2, -1


def _sorted_segments(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The stored rows with their segment and their place in the order of all rows."""
    # Rows that are equal in every order column are interchangeable, so chance may spread them.
    keys = [F.col(c).asc_nulls_first() for c in [*order, "__spread"]]
    placed = (
        df.withColumn("__spread", F.rand(1)).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .drop("__spread").withColumn(_PLACE, F.monotonically_increasing_id())
    )
    # The upper bits of a place are the number of its partition.
    return stage(placed, "scan").withColumn(_SEGMENT, F.shiftright(_PLACE, 33))


def _carried_rows(rows: DataFrame, entity: str, known: set[str], last: set[str]) -> DataFrame:
    """Two rows for each segment in which an entity goes on.

    The first holds the last non-null values of the ``known`` columns in all
    earlier segments, the second the ``last`` columns of the row just before.
    """
    ends = rows.groupBy(entity, _SEGMENT).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(_PLACE))).alias(f"__known_{c}") for c in sorted(known)],
        *[F.max_by(c, _PLACE).alias(f"__last_{c}") for c in sorted(last)],
    )
    by_entity = Window.partitionBy(entity).orderBy(_SEGMENT)
    so_far = by_entity.rowsBetween(Window.unboundedPreceding, 0)
    carried = ends.select(
        entity, F.lead(_SEGMENT).over(by_entity).alias(_SEGMENT),
        *[F.last(f"__known_{c}", ignorenulls=True).over(so_far).alias(f"__known_{c}") for c in sorted(known)],
        *[f"__last_{c}" for c in sorted(last)],
    ).where(F.col(_SEGMENT).isNotNull())
    both = carried.withColumn(_PLACE, F.explode(F.array(F.lit(_LAST_KNOWN).cast("long"), F.lit(_LAST_ROW).cast("long"))))
    values = []
    for c in sorted(known | last):
        value = F.when(F.col(_PLACE) == _LAST_KNOWN, F.col(f"__known_{c}")) if c in known else F.lit(None)
        if c in last:
            value = F.when(F.col(_PLACE) == _LAST_ROW, F.col(f"__last_{c}")).otherwise(value)
        values.append(value.alias(c))
    return both.select(entity, _SEGMENT, _PLACE, *values)


def entity_scan(
    df: DataFrame,
    entity: str,
    date: str,
    *,
    tiebreak: Sequence[str] = (),
    fill: Mapping[str, str] | None = None,
    lag: Mapping[str, str] | None = None,
    lag_filled: Mapping[str, str] | None = None,
    first_flag: str | None = None,
) -> DataFrame:
    """Ordered per-entity scan: forward fills and lags in date order.

    ``fill``       maps an output column to an input column: the last non-null
                   input value at or before the row (unlimited, never backward;
                   NaN and zero count as values).
    ``lag``        maps an output column to an input column: the input value of
                   the previous row, however old.
    ``lag_filled`` maps an output column to a ``fill`` output: the previous
                   row's filled value.
    ``first_flag`` names a boolean column that is true on each entity's first row.

    Rows are ordered by ``date`` then ``tiebreak`` (ascending, NULLs first).
    The input is evaluated when the function is called and written once to the
    shared checkpoint folder.  Spark's own partition settings size the segments.
    """
    fill, lag, lag_filled = dict(fill or {}), dict(lag or {}), dict(lag_filled or {})
    rows = _sorted_segments(df, [entity, date, *tiebreak])
    carried = _carried_rows(rows, entity, set(fill.values()), set(lag.values()))

    in_order = Window.partitionBy(_SEGMENT, entity).orderBy(_PLACE)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    new = {out: F.last(source, ignorenulls=True).over(so_far) for out, source in fill.items()}
    new |= {out: F.lag(source).over(in_order) for out, source in lag.items()}
    if first_flag:
        new[first_flag] = F.lag(F.lit(True)).over(in_order).isNull()
    kept = [c for c in df.columns if c not in new]
    scanned = rows.unionByName(carried, allowMissingColumns=True).select(
        *kept, _SEGMENT, _PLACE, *[value.alias(out) for out, value in new.items()])
    if lag_filled:
        scanned = scanned.select("*", *[F.lag(filled).over(in_order).alias(out) for out, filled in lag_filled.items()])
    return scanned.where(F.col(_PLACE) >= 0).drop(_SEGMENT, _PLACE)


def forward_fill(df: DataFrame, entity: str, date: str, cols: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Replace each column by its last non-null value at or before the row, per entity in date order."""
    filled = entity_scan(df, entity, date, tiebreak=tiebreak, fill={f"__ff_{c}": c for c in cols})
    return filled.select(*[F.col(f"__ff_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def lag_values(df: DataFrame, entity: str, date: str, cols: Sequence[str], tiebreak: Sequence[str] = (),
               suffix: str = "_lag") -> DataFrame:
    """Add ``<col><suffix>``: the previous row's value per entity in date order, however old."""
    return entity_scan(df, entity, date, tiebreak=tiebreak, lag={f"{c}{suffix}": c for c in cols})


def entity_span(df: DataFrame, entity: str = "company_symbol", date: str = "date") -> DataFrame:
    """First and last date of each entity and their calendar years."""
    return (
        df.where(F.col(date).isNotNull())
        .groupBy(entity)
        .agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))
        .select(
            entity, "first_date", "last_date",
            F.year("first_date").alias("first_year"), F.year("last_date").alias("last_year"),
        )
    )


def reporting_days(df: DataFrame, entity: str = "company_symbol", date: str = "date") -> DataFrame:
    """Distinct (entity, month, day) pairs on which the entity has a row."""
    return (
        df.where(F.col(date).isNotNull())
        .select(entity, F.month(date).alias("month"), F.dayofmonth(date).alias("day"))
        .distinct()
    )


def calendar_skeleton(df: DataFrame, entity: str = "company_symbol", date: str = "date") -> DataFrame:
    """Every expected date of each entity: each month/day it ever used, in every year of its span.

    One aggregation per entity gathers the span and the set of month/day
    pairs (at most 366 per entity, so the set is bounded whatever the data
    size); two generators then expand years x pairs.  Pairs that name no real
    date in a year (29 February in a common year) give nothing, and dates
    outside the span are dropped.
    """
    md = F.struct(F.month(date).alias("m"), F.dayofmonth(date).alias("d"))
    per_entity = (
        df.where(F.col(date).isNotNull())
        .groupBy(entity)
        .agg(F.min(date).alias("__lo"), F.max(date).alias("__hi"), F.collect_set(md).alias("__mds"))
    )
    years = per_entity.select(
        entity, "__lo", "__hi", "__mds",
        F.explode(F.sequence(F.year("__lo"), F.year("__hi"))).alias("__y"),
    )
    days = years.select(entity, "__lo", "__hi", "__y", F.explode("__mds").alias("__md"))
    built = days.select(
        entity, "__lo", "__hi",
        build_date(F.col("__y"), F.col("__md.m"), F.col("__md.d")).alias(date),
    )
    return built.where(F.col(date).between(F.col("__lo"), F.col("__hi"))).select(entity, date)


def place_on_skeleton(
    skeleton: DataFrame, rows: DataFrame, entity: str = "company_symbol", date: str = "date"
) -> DataFrame:
    """Left join of the skeleton to the rows, written as rows + skeleton dates without rows.

    Every row's date is in the skeleton, so ``skeleton LEFT JOIN rows`` equals
    the rows themselves plus one all-NULL row per skeleton date that has no
    row.  The anti join runs on distinct keys only, so a key repeated many
    times never skews a join; the union needs no shuffle at all.
    """
    keys = rows.select(entity, date).distinct()
    gaps = skeleton.join(keys, [entity, date], "left_anti")
    return rows.unionByName(gaps, allowMissingColumns=True)


def select_entities(df: DataFrame, entities: Sequence[str] | DataFrame | None, entity: str = "company_symbol") -> DataFrame:
    """Restrict to chosen entities: a list (exact match) or a one-column DataFrame of keys."""
    if entities is None:
        return df
    if isinstance(entities, DataFrame):
        return df.join(entities.select(F.col(entities.columns[0]).alias(entity)).distinct(), entity, "left_semi")
    return df.where(F.col(entity).isin(list(entities)))
