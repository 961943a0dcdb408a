"""Finding the values at given ranks by counting, without ordering or moving rows.

The range of the values is cut into cells of equal width and the rows of each cell are counted. The cell that holds a
wanted rank becomes the next, smaller range, until it holds a single value. Whole numbers, decimals and 64-bit hashes are
cut by their leading bits. Each round is one scan of one column whose result, a row per cell in use, comes to the driver.
Two rounds settle columns of up to eight digits, and nearly always any other column.

Decimals of so few digits take the same values again and again. They are counted per value first, in one scan of the table,
and the rounds read these counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.sources.lake import materialised

CELL_BITS = 16
#: Decimals of at most so many digits are counted per value before the rounds.
REPEATING_DIGITS = 8
Counts = Mapping[Hashable, int]


@dataclass(frozen=True)
class Place:
    """A value found at a rank, the rows with smaller values, and the rows with the same value."""

    value: float | int
    before: int
    same: int


@dataclass(frozen=True)
class Selected:
    """What a selection found in one group: all rows, those with a value, and the places by rank (from 0)."""

    rows: int
    values: int
    places: dict[int, Place]


def _cell(v: Column, low: float | int, high: float | int) -> Column:
    """The cell of a value between ``low`` and ``high``; larger values never have smaller cells."""
    if isinstance(low, int):
        shift = max((high - low).bit_length() - CELL_BITS, 0)
        return F.shiftright(v, shift) - F.lit(low >> shift)
    if math.isinf(high - low):  # both ends go into cells of their own
        return F.when(v == low, 0).when(v == high, 2).otherwise(1).cast("long")
    return F.floor((v - low) / (high - low) * ((1 << CELL_BITS) - 1)).cast("long")


def _as_numbers(df: DataFrame, value: Column) -> tuple[Column, tuple[int, int] | None, int]:
    """The value as a long or a double, the range of its type (None for doubles), and the power of ten it was raised by."""
    kind = df.select(value.alias("v")).schema["v"].dataType
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        high = 10**kind.precision
        return (value * F.lit(Decimal(10**kind.scale))).cast("long"), (-high, high), kind.scale
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return value.cast("long"), (-(1 << 63), (1 << 63) - 1), 0
    value = value.cast("double")
    return F.when(~F.isnan(value), value), None, 0


def _repeats(df: DataFrame, value: Column) -> bool:
    """Whether the value's type has so few digits that a long column must repeat its values."""
    kind = df.select(value.alias("v")).schema["v"].dataType
    return isinstance(kind, T.DecimalType) and kind.precision <= REPEATING_DIGITS


def select_ranks(
    df: DataFrame, value: Column, ranks: Callable[[Counts], Mapping[Hashable, Iterable[int]]], by: Column | None = None
) -> dict[Hashable, Selected]:
    """The values at the wanted ranks of each group, counted from 0 in ascending order.

    ``ranks`` gets the number of values of every group and returns the ranks wanted in each. ``by`` names the group, of which there may be few; without it there is one, None. NULL and NaN values have no rank.
    ``df`` is read two or three times, and once if its values are decimals of few digits; the value and group columns only.
    """
    v, limits, scale = _as_numbers(df, value)
    rows = df.select((F.lit(None).cast("int") if by is None else by).alias("g"), v.alias("v"))
    if _repeats(df, value):
        rows = materialised(rows.groupBy("g", "v").agg(F.count("*").alias("n")), "value-counts")
    else:
        rows = rows.withColumn("n", F.lit(1))
    if limits is None:
        ends = rows.agg(F.min("v"), F.max("v")).first()
        limits = (0.0, 0.0) if ends[0] is None else tuple(ends)

    def counted(at: Column, cell: Column) -> dict[tuple, list]:
        out: dict[tuple, list] = {}
        sums = rows.groupBy("g", at.alias("at"), cell.alias("cell")).agg(F.sum("n").alias("n"), F.min("v"), F.max("v"))
        for g, part, place, *found in sorted(sums.where("at IS NOT NULL").collect(), key=lambda r: (r["cell"] is None, r["cell"])):
            out.setdefault((g, part), []).append((place, *found))
        return out

    first = F.lit(0).cast("long") if limits[0] == limits[1] else _cell(F.col("v"), *limits)
    cells = counted(F.lit(0), F.when(F.col("v").isNotNull(), first))
    totals = {g: (sum(c[1] for c in found), sum(c[1] for c in found if c[0] is not None)) for (g, _), found in cells.items()}
    places: dict[Hashable, dict[int, Place]] = {g: {} for g in totals}
    # Ranges still to be cut: group, number of the range, rows before it, and the ranks wanted in it.
    waiting = [(g, 0, 0, sorted(set(wanted))) for g, wanted in ranks({g: n for g, (_, n) in totals.items()}).items()]
    while waiting:
        ranges: dict[tuple, list[int]] = {}
        for g, part, before, wanted in waiting:
            for place, n, low, high in cells[g, part]:
                inside = [k for k in wanted if before <= k < before + n] if place is not None else []
                if inside and low == high:
                    places[g] |= dict.fromkeys(inside, Place(low / 10**scale if scale else low, before, n))
                elif inside:
                    ranges[g, low, high, before] = inside
                before += n
        waiting, at, cell = [], F.lit(None).cast("int"), F.lit(None).cast("long")
        for number, ((g, low, high, before), inside) in enumerate(ranges.items()):
            here = F.col("g").eqNullSafe(F.lit(g)) & F.col("v").between(low, high)
            at, cell = F.when(here, number).otherwise(at), F.when(here, _cell(F.col("v"), low, high)).otherwise(cell)
            waiting.append((g, number, before, inside))
        if waiting:
            cells = counted(at, cell)
    return {g: Selected(*totals[g], places[g]) for g in totals}


@dataclass(frozen=True)
class Percentile:
    """A linearly interpolated percentile, with the rows below it and the rows up to and including it."""

    value: float
    below: int
    up_to: int


def percentiles(df: DataFrame, col: str, probs: Iterable[float]) -> tuple[int, int, list[Percentile]]:
    """All rows of ``df``, those with a value in ``col``, and its percentiles (none without values)."""
    probs = list(probs)

    def wanted(counts: Counts) -> dict[Hashable, set[int]]:
        return {g: {k for p in probs for k in (math.floor((n - 1) * p), math.ceil((n - 1) * p))} for g, n in counts.items() if n}

    found = select_ranks(df, F.col(col), wanted).get(None)
    if found is None or not found.values:
        return (found.rows if found else 0), 0, []
    out = []
    for p in probs:
        position = (found.values - 1) * p
        low, high = found.places[math.floor(position)], found.places[math.ceil(position)]
        a, b = float(low.value), float(high.value)
        value = a + (b - a) * (position - math.floor(position))
        below = low.before if value == a else high.before
        out.append(Percentile(value, below, high.before + high.same if value == b else high.before))
    return found.rows, found.values, out


def smallest_of(
    df: DataFrame, value: Column, quotas: Callable[[Counts], Counts], by: Column | None = None
) -> Callable[[DataFrame, str], DataFrame]:
    """Find the smallest values of each group, as many as its quota, among the rows of ``df``.

    ``quotas`` gets the number of values of every group. The result is a function (rows, flag) that adds the column ``flag``
    to ``df``, or to a table with the same values and more columns. Rows are compared with the value at the quota, so none is
    moved. Only if rows that share this value are on both sides of the quota, those rows are numbered.
    """
    wanted: dict[Hashable, int] = {}

    def last(counts: Counts) -> dict[Hashable, list[int]]:
        wanted.update((g, quota) for g, quota in quotas(counts).items() if quota > 0)
        return {g: [quota - 1] for g, quota in wanted.items()}

    found = select_ranks(df, value, last, by)
    group = F.lit(None).cast("int") if by is None else by
    inside, left = F.lit(False), F.lit(None).cast("long")
    tied = False
    for g, quota in wanted.items():
        edge, here = found[g].places[quota - 1], group.eqNullSafe(F.lit(g))
        inside = F.when(here, value <= F.lit(edge.value)).otherwise(inside)
        if edge.before + edge.same > quota:
            tied = True
            left = F.when(here & (value == F.lit(edge.value)), F.lit(quota - edge.before)).otherwise(left)

    def flagged(rows: DataFrame, flag: str) -> DataFrame:
        out = rows.withColumn(flag, F.coalesce(inside, F.lit(False)))
        if not tied:
            return out
        order = Window.partitionBy(group).orderBy(F.xxhash64(*rows.columns))
        numbered = rows.where(left.isNotNull()).withColumn(flag, F.row_number().over(order) <= left)
        return out.where(left.isNull()).unionByName(numbered)

    return flagged
