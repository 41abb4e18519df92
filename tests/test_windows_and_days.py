"""Window validation, day-key predicates for every key type, and calendar-day expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lake_export.functions.days import covering_days, day_range_predicate, expand_days, interval_bounds
from lake_export.functions.times import parse_iso_instant
from lake_export.functions.window import TimeWindow, WindowError

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)


def test_whole_hours():
    with pytest.raises(WindowError):
        TimeWindow.parse("2023-12-31T22:30:00Z", "2023-12-31T23:00:00Z", AS_OF)
    w = TimeWindow.parse("2023-12-31T23:00:00Z", "2024-01-01T00:00:00Z", AS_OF)
    assert (w.first_day, w.last_day) == (dt.date(2023, 12, 31), dt.date(2024, 1, 1))


@pytest.mark.parametrize("start,end", [
    ("2024-01-05", "2024-01-06T00:00:00Z"), ("2024-01-05T00:00:00Z", "2024-01-06"),  # no time of day
    ("2024-04-01T01:00:00Z", "2024-04-01T02:00:00Z"),  # after the day of the run
    ("2024-01-06T01:00:00Z", "2024-01-06T00:00:00Z"),  # ends before it starts
    ("2024-01-05T00:00:00Z\n", "2024-01-06T00:00:00Z"), ("2023-02-29T00:00:00Z", "2023-03-01T00:00:00Z"),
])
def test_rejected_windows(start, end):
    with pytest.raises(WindowError):
        TimeWindow.parse(start, end, AS_OF)


def test_window_days_and_padding():
    w = TimeWindow.parse("2024-01-10T00:00:00Z", "2024-01-12T00:00:00Z", AS_OF)
    assert w.days() == (dt.date(2024, 1, 10), dt.date(2024, 1, 12))
    assert w.days(pad=1) == (dt.date(2024, 1, 9), dt.date(2024, 1, 13))
    assert w.days(lookback=7) == (dt.date(2024, 1, 3), dt.date(2024, 1, 12))
    shifted = TimeWindow.parse("2024-01-11T07:00:00+07:00", "2024-01-12T00:00:00Z", AS_OF)
    assert shifted.first_day == dt.date(2024, 1, 11)


def _key_table(spark, kind):
    days = [dt.date(2023, 12, 29) + dt.timedelta(days=i) for i in range(7)]
    rows = []
    for i, d in enumerate(days):
        for tenant in (1, 2):
            if kind == "int":
                k = int(d.strftime("%Y%m%d"))
            elif kind == "compact":
                k = d.strftime("%Y%m%d")
            elif kind == "dashed":
                k = d.isoformat()
            elif kind == "date":
                k = d
            else:
                k = dt.datetime.combine(d, dt.time(23, 30), tzinfo=UTC)
            rows.append((i * 2 + tenant, tenant, k))
    rows.append((99, 1, None))
    spark_type = {"int": "int", "compact": "string", "dashed": "string", "date": "date",
                  "timestamp": "timestamp"}[kind]
    return spark.createDataFrame(rows, f"id long, tenant_id int, k {spark_type}")


@pytest.mark.parametrize("kind", ["int", "compact", "dashed", "date", "timestamp"])
def test_range_predicate_every_key_type(spark, kind):
    df = _key_table(spark, kind)
    fmt = "yyyy-MM-dd" if kind == "dashed" else ("yyyyMMdd" if kind == "compact" else None)
    dtype = df.schema["k"].dataType
    lo, hi = dt.date(2023, 12, 31), dt.date(2024, 1, 2)
    assert df.where(day_range_predicate("k", dtype, lo, hi, fmt)).count() == 6
    lo, hi = dt.date(2023, 12, 30), dt.date(2024, 1, 3)
    assert df.where(day_range_predicate("k", dtype, lo, hi, fmt)).count() == 10


def test_text_keys_that_name_no_day_drop_out(spark):
    df = spark.createDataFrame([("20240130",), ("20240140",), ("2024013a",), ("20240201",), (" 2024020",)],
                               "k string")
    p = day_range_predicate("k", df.schema["k"].dataType, dt.date(2024, 1, 30), dt.date(2024, 2, 2), "yyyyMMdd")
    assert sorted(r[0] for r in df.where(p).collect()) == ["20240130", "20240201"]


def test_covering_days_known_lists(spark):
    # Two known day lists, from epoch seconds in UTC.
    def keys(seconds, span, unit):
        df = spark.createDataFrame([(s,) for s in seconds], "s long").select(
            F.timestamp_seconds("s").alias("timestamp"))
        return [r[0] for r in covering_days(df, span, unit).collect()]

    assert keys([1639037433, 1639048233, 1639098633, 1639177833], 3, "hours") == \
        ["20211209", "20211210", "20211211"]
    assert keys([1639037433, 1639048233, 1640252689], 2, "days") == \
        [f"202112{d:02d}" for d in range(7, 12)] + [f"202112{d:02d}" for d in range(21, 26)]


def test_month_bounds_clamp_and_ignore_session_zone(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 31, 5, 0, tzinfo=UTC)), (2, None)],
                               "id int, t timestamp")
    out = {r["id"]: r for r in interval_bounds(df, "t", 1, "month").collect()}
    lower = out[1]["lower"].astimezone(UTC)
    upper = out[1]["upper"].astimezone(UTC)
    assert (lower.date(), lower.hour) == (dt.date(2024, 2, 29), 5)
    assert (upper.date(), upper.hour) == (dt.date(2024, 4, 30), 5)
    assert out[2]["lower"] is None and out[2]["upper"] is None


def test_expand_days_guards(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 23, tzinfo=UTC), dt.datetime(2024, 1, 3, 1, tzinfo=UTC)),
            (2, dt.datetime(2024, 1, 5, tzinfo=UTC), dt.datetime(2024, 1, 4, tzinfo=UTC)),
            (3, None, dt.datetime(2024, 1, 4, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "id int, a timestamp, b timestamp")
    got = sorted((r["id"], r["day"]) for r in expand_days(df, "a", "b", keep=["id"]).collect())
    assert got == [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)), (1, dt.date(2024, 1, 3))]


def test_iso_parse_rules(spark):
    texts = ["2024-01-10T23:30:00+07:00", "2024-02-30T00:00:00Z", "2024-01-10T00:00:00.123456789Z",
             "2024-01-10T23:59:60Z", "2024-01-10", " 2024-01-10T00:00:00Z", "1704067200",
             "2024-01-10 10:00:00", "31/01/2024 10:15", "", None, "2024-01-10T05:00:00-05:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_instant("s")).collect()]
    got = [g.astimezone(UTC) if g is not None else None for g in got]
    assert got == [dt.datetime(2024, 1, 10, 16, 30, tzinfo=UTC), None,
                   dt.datetime(2024, 1, 10, 0, 0, 0, 123456, tzinfo=UTC), None, None, None, None,
                   None, None, None, None, dt.datetime(2024, 1, 10, 10, 0, tzinfo=UTC)]


def _python_instant(text):
    from lake_export.functions.window import parse_instant

    try:
        return parse_instant(text)
    except WindowError:
        return None


def test_iso_parse_matches_python_on_generated_texts(spark):
    import random

    rng = random.Random(5)
    parts = []
    for _ in range(400):
        y = rng.choice(["2023", "2024", "1999", "20245"])
        mo = rng.choice(["01", "02", "12", "13", "00", "1"])
        d = rng.choice(["01", "28", "29", "30", "31", "32"])
        h = rng.choice(["00", "07", "23", "24"])
        mi = rng.choice(["00", "30", "59", "60"])
        s = rng.choice(["00", "59", "60", "5"])
        frac = rng.choice(["", ".1", ".123456", ".123456789", ".1234567890", "."])
        zone = rng.choice(["Z", "+00:00", "+07:00", "-05:30", "+18:00", "+19:00", "z", "+0700", ""])
        sep = rng.choice(["T", "T", "T", " "])
        parts.append(f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}")
    df = spark.createDataFrame([(t,) for t in parts], "s string")
    got = [r[0] for r in df.select(parse_iso_instant("s")).collect()]
    for text, value in zip(parts, got):
        want = _python_instant(text)
        value = value.astimezone(UTC) if value is not None else None
        assert value == want, text


def test_wall_times_without_zone_read_as_utc(spark):
    ntz = spark.createDataFrame([(dt.datetime(2021, 12, 9, 23, 30),), (None,)], "t timestamp_ntz")
    aware = spark.createDataFrame([(dt.datetime(2021, 12, 9, 23, 30, tzinfo=UTC),), (None,)], "t timestamp")
    assert covering_days(ntz, 1, "hour").collect() == covering_days(aware, 1, "hour").collect()
    a = interval_bounds(ntz, "t", 1, "month").where(F.col("t").isNotNull()).first()
    assert a["lower"].astimezone(UTC) == dt.datetime(2021, 11, 9, 23, 30, tzinfo=UTC)


def test_text_key_without_a_format_reads_either_form(spark):
    df = spark.createDataFrame([("20240110",), ("2024-01-11",), ("2024-01-20",), ("bad",), (None,)], "k string")
    p = day_range_predicate("k", df.schema["k"].dataType, dt.date(2024, 1, 10), dt.date(2024, 1, 12))
    assert sorted(r[0] for r in df.where(p).collect()) == ["2024-01-11", "20240110"]


def test_iso_text_keys_name_their_utc_day(spark):
    df = spark.createDataFrame([("2024-01-11T23:30:00-05:00",), ("2024-01-12T05:00:00+07:00",), ("N/A",)], "k string")
    p = day_range_predicate("k", df.schema["k"].dataType, dt.date(2024, 1, 10), dt.date(2024, 1, 11))
    assert [r[0] for r in df.where(p).collect()] == ["2024-01-12T05:00:00+07:00"]
