"""ISO-8601 zoned text times as column expressions.

Accepted text is exactly ``yyyy-MM-ddTHH:mm:ss``, an optional fraction of 1 to 9
digits, then ``Z`` or a ``+HH:mm``/``-HH:mm`` offset, naming a real calendar
instant. Anything else (outer spaces, bare dates, other separators, epoch digits,
impossible dates, empty text) gives NULL, never an error. Fractions beyond
microseconds are truncated, Spark's timestamp precision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .days import COMPACT, DASHED, utc_date

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


# Spark datetime pattern of the accepted shape: 1 to 9 fraction digits, "Z" or an offset.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_iso_instant(text: Column | str) -> Column:
    """The instant a strict ISO zoned text names, as ``timestamp``; NULL if it names none.

    The regular expression fixes the exact shape (no padding, bare dates or other
    separators); the pattern parse then rejects impossible dates, hour 24 and second 60,
    and applies the offset, so the session time zone plays no part.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(c, F.lit(ISO_FORMAT)))


def is_utc_text(text: Column | str) -> Column:
    """True when the text's zone designator is ``Z`` or ``+00:00``."""
    c = F.col(text) if isinstance(text, str) else text
    return c.endswith("Z") | c.endswith("+00:00")


def is_whole_hour(ts: Column) -> Column:
    """True when the instant has zero minutes, seconds and fraction in UTC."""
    return F.pmod(F.unix_micros(ts), F.lit(3_600_000_000)) == 0


def normalize_times(df: DataFrame, text_col: str, instant_col: str = "created_utc",
                    key_col: str = "day_key", report_col: str = "report_date") -> DataFrame:
    """Add the UTC instant, its ``yyyyMMdd`` day key and ``yyyy-MM-dd`` report date."""
    instant = parse_iso_instant(text_col)
    day = utc_date(F.col(instant_col))
    return (df.withColumn(instant_col, instant)
              .withColumns({key_col: F.date_format(day, COMPACT),
                            report_col: F.date_format(day, DASHED)}))


def audit_time_ranges(df: DataFrame, start_col: str, end_col: str, as_of: dt.datetime,
                      id_col: str, keep: list[str] | None = None) -> DataFrame:
    """Flag each (start, end) pair against the window rules, one row per input row.

    ``parse_ok`` needs both ends to parse; the other flags are NULL unless it holds.
    ``valid`` is parse_ok, whole_hour, not_future and ordered; ``utc`` is informative.
    ``keep`` columns of the input pass through after the id.
    """
    keep = [c for c in (keep or []) if c != id_col]
    s, e = parse_iso_instant(start_col), parse_iso_instant(end_col)
    parsed = df.select(F.col(id_col), *keep, F.col(start_col).alias("_s_text"),
                       F.col(end_col).alias("_e_text"), s.alias("_s"), e.alias("_e"))
    ok = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    limit = F.lit(as_of.astimezone(dt.timezone.utc))
    # Instants hold microseconds; what the text says below that still counts.
    finer = lambda text: F.col(text).rlike(r"\.\d{6}\d*[1-9]")
    whole = lambda ts, text: is_whole_hour(F.col(ts)) & ~finer(text)
    past = lambda ts, text: (F.col(ts) < limit) | (F.col(ts) == limit) & ~finer(text)
    flags = {
        "whole_hour": whole("_s", "_s_text") & whole("_e", "_e_text"),
        "not_future": past("_s", "_s_text") & past("_e", "_e_text"),
        "ordered": F.col("_s") <= F.col("_e"),
        "utc": is_utc_text(F.col("_s_text")) & is_utc_text(F.col("_e_text")),
    }
    out = parsed.select(F.col(id_col), *keep, ok.alias("parse_ok"),
                        *[F.when(ok, v).alias(k) for k, v in flags.items()])
    valid = (F.col("parse_ok") & F.coalesce(F.col("whole_hour") & F.col("not_future")
                                            & F.col("ordered"), F.lit(False)))
    return out.withColumn("valid", valid)


def rule_failure_aggregates() -> list[Column]:
    """Aggregates counting the rows that fail each rule of :func:`audit_time_ranges`."""
    return [
        F.count_if(~F.col("parse_ok")).alias("bad_parse"),
        F.count_if(F.col("whole_hour") == F.lit(False)).alias("not_whole_hour"),
        F.count_if(F.col("not_future") == F.lit(False)).alias("future"),
        F.count_if(F.col("ordered") == F.lit(False)).alias("reversed"),
        F.count_if(F.col("utc") == F.lit(False)).alias("non_utc"),
        F.count_if(~F.col("valid")).alias("invalid"),
    ]


def rule_failure_counts(audit: DataFrame) -> DataFrame:
    """One row with the number of rows failing each rule of :func:`audit_time_ranges`."""
    return audit.agg(*rule_failure_aggregates())
