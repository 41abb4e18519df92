"""Day keys of every stored type, range predicates, and calendar-day expressions.

Datasets key their rows by day in several physical forms: ``int`` ``yyyyMMdd``,
compact or dashed text, ``date`` and ``timestamp``. Predicates are built with
literals of the column's own type so that Parquet row-group statistics and
partition pruning apply, followed by an exact day check where text or integer
forms admit values that are not real days.

All instants are read in UTC; no expression here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

COMPACT = "yyyyMMdd"
DASHED = "yyyy-MM-dd"

_SPAN_UNITS = ("year", "month", "week", "day", "hour", "minute", "second")
_PY_FORMAT = {COMPACT: "%Y%m%d", DASHED: "%Y-%m-%d"}


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a ``timestamp`` (an instant), independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def as_instant(col: Column | str, dtype: T.DataType) -> Column:
    """A ``timestamp`` (instant) for a time column; ``timestamp_ntz`` is read as UTC wall time.

    The wall time is rendered and re-read with an explicit ``Z``, so the session time
    zone plays no part.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        text = F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
        return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")
    if isinstance(dtype, T.TimestampType):
        return c
    raise TypeError(f"not a time column: {dtype.simpleString()}")


def text_day(text: Column, fmt: str) -> Column:
    """Date named by day text in ``fmt``; NULL for anything else (never an error)."""
    pattern = r"^\d{8}$" if fmt == COMPACT else r"^\d{4}-\d{2}-\d{2}$"
    parsed = F.to_date(F.try_to_timestamp(text, F.lit(fmt)))
    return F.when(text.rlike(pattern), parsed)


def day_of(col: Column | str, dtype: T.DataType, key_format: str | None = None) -> Column:
    """The calendar day a key value names, as ``date``.

    Integers are read as ``yyyyMMdd``; text in ``key_format``, or when that is not
    given as ``yyyyMMdd``, ``yyyy-MM-dd`` or an ISO zoned instant (its UTC day); dates
    as they are, timestamps at their UTC day and ``timestamp_ntz`` as UTC wall time.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return text_day(c.cast("string"), COMPACT)
    if isinstance(dtype, T.StringType):
        if key_format is not None:
            return text_day(c, key_format)
        from .times import parse_iso_instant

        return F.coalesce(text_day(c, COMPACT), text_day(c, DASHED), utc_date(parse_iso_instant(c)))
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampType):
        return utc_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    raise TypeError(f"cannot read a day from a {dtype.simpleString()} column")


def day_key_text(col: Column | str, dtype: T.DataType, key_format: str | None = None) -> Column:
    """A key value rendered as compact ``yyyyMMdd`` text (NULL if it names no day)."""
    return F.date_format(day_of(col, dtype, key_format), COMPACT)


def day_range_predicate(col_name: str, dtype: T.DataType, lo: dt.date, hi: dt.date,
                        key_format: str | None = None) -> Column:
    """Rows whose key names a day in ``[lo, hi]``; NULL and unreadable keys drop out.

    The first conjunct compares the raw column with literals of its own type, which
    Spark pushes to the Parquet reader and to partition pruning. The second makes the
    test exact for integer and text keys, which admit values that are no real day.
    """
    c = F.col(col_name)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        raw = c.between(int(lo.strftime("%Y%m%d")), int(hi.strftime("%Y%m%d")))
        return raw & day_of(c, dtype).between(F.lit(lo), F.lit(hi))
    if isinstance(dtype, T.StringType):
        if key_format is None:
            # Unknown text format: read either form, at the cost of the pushed bounds.
            return day_of(c, dtype).between(F.lit(lo), F.lit(hi))
        py = _PY_FORMAT[key_format]
        raw = c.between(lo.strftime(py), hi.strftime(py))
        return raw & text_day(c, key_format).between(F.lit(lo), F.lit(hi))
    if isinstance(dtype, T.DateType):
        return c.between(F.lit(lo), F.lit(hi))
    if isinstance(dtype, T.TimestampType):
        start = dt.datetime.combine(lo, dt.time(), tzinfo=dt.timezone.utc)
        stop = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        return (c >= F.lit(start)) & (c < F.lit(stop))
    if isinstance(dtype, T.TimestampNTZType):
        start = F.lit(lo.isoformat()).cast("timestamp_ntz")
        stop = F.lit((hi + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        return (c >= start) & (c < stop)
    raise TypeError(f"cannot range-filter a {dtype.simpleString()} key")


def shift_instant(ts: Column, amount: int, unit: str) -> Column:
    """``ts`` moved by ``amount`` units, computed on the UTC calendar.

    Months and years clamp to the target month's last day (31 March minus one month
    is 29 February in a leap year) and keep the time of day.
    """
    unit = unit.lower().rstrip("s")
    if unit not in _SPAN_UNITS:
        raise ValueError(f"unknown span unit {unit!r}; expected one of {_SPAN_UNITS}")
    micros = F.unix_micros(ts)
    fixed = {"week": 7 * MICROS_PER_DAY, "day": MICROS_PER_DAY, "hour": 3_600_000_000,
             "minute": 60_000_000, "second": 1_000_000}
    if unit in fixed:
        return F.timestamp_micros(micros + F.lit(amount * fixed[unit]))
    months = amount * (12 if unit == "year" else 1)
    day = utc_date(ts)
    time_of_day = micros - F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    moved = F.add_months(day, months)
    return F.timestamp_micros(F.unix_date(moved).cast("long") * F.lit(MICROS_PER_DAY) + time_of_day)


def interval_bounds(df, ts_col: str, span: int, unit: str, lower: str = "lower",
                    upper: str = "upper"):
    """Add ``lower = ts - span`` and ``upper = ts + span`` columns (NULL times give NULL).

    The bounds are instants (``timestamp``); a ``timestamp_ntz`` input is read as UTC.
    """
    ts = as_instant(ts_col, df.schema[ts_col].dataType)
    return df.withColumns({lower: shift_instant(ts, -span, unit), upper: shift_instant(ts, span, unit)})


def day_sequence(lo: Column, hi: Column) -> Column:
    """Every date from ``lo`` to ``hi`` inclusive; empty when reversed or either is NULL."""
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo <= hi),
                  F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))


def expand_days(df, start_col: str, end_col: str, out_col: str = "day", keep: list[str] | None = None):
    """One row per UTC calendar day from the day of ``start_col`` to that of ``end_col``."""
    start_type = df.schema[start_col].dataType
    end_type = df.schema[end_col].dataType
    lo = day_of(start_col, start_type)
    hi = day_of(end_col, end_type)
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*cols, F.explode(day_sequence(lo, hi)).alias(out_col))


def covering_days(df, span: int, unit: str):
    """Distinct ``yyyyMMdd`` keys of every UTC day touched by ``[t - span, t + span]``.

    Reads the first column of ``df``, whatever its name. The (first, last) day pairs
    are deduplicated before exploding, so repeated times cost one sequence each.
    """
    first = df.columns[0]
    t = as_instant(first, df.schema[first].dataType)
    pairs = (df.where(t.isNotNull())
             .select(utc_date(shift_instant(t, -span, unit)).alias("lo"),
                     utc_date(shift_instant(t, span, unit)).alias("hi"))
             .distinct())
    days = pairs.select(F.explode(day_sequence(F.col("lo"), F.col("hi"))).alias("d")).distinct()
    return days.select(F.date_format("d", COMPACT).alias("day_key")).orderBy("day_key")
