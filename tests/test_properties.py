"""Properties of window scans and covering days, over generated windows and inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lake_export.functions.days import covering_days
from lake_export.functions.window import TimeWindow
from lake_export.sources import scans

UTC = dt.timezone.utc
FIRST = dt.date(2023, 10, 1)

days = st.integers(min_value=0, max_value=190)
spans = st.integers(min_value=0, max_value=6)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _window(start: int, span: int) -> TimeWindow:
    a = dt.datetime.combine(FIRST + dt.timedelta(days=start), dt.time(), tzinfo=UTC)
    b = a + dt.timedelta(days=span)
    return TimeWindow.parse(a.strftime("%Y-%m-%dT%H:%M:%SZ"), b.strftime("%Y-%m-%dT%H:%M:%SZ"),
                            as_of=dt.datetime(2030, 1, 1, tzinfo=UTC))


@SETTINGS
@given(start=days, span=spans, pad=st.integers(min_value=0, max_value=3))
def test_padded_scan_contains_exact_scan(spark, sf, start, span, pad):
    path = f"{sf}/invoices.parquet"
    w = _window(start, span)
    exact = scans.scan_range(spark, path, w, "created_at_date").select("invoice_id")
    padded = scans.scan_padded(spark, path, w, "created_at_date", pad=pad).select("invoice_id")
    assert exact.subtract(padded).count() == 0
    assert padded.count() >= exact.count()


@SETTINGS
@given(start=days, span=spans, gap=st.integers(min_value=1, max_value=5))
def test_disjoint_windows_share_no_rows(spark, sf, start, span, gap):
    path = f"{sf}/refunds.parquet"
    a = _window(start, span)
    b = _window(start + span + gap, span)
    ra = scans.scan_range(spark, path, a, "refund_time_date", key_format="yyyy-MM-dd").select("refund_id")
    rb = scans.scan_range(spark, path, b, "refund_time_date", key_format="yyyy-MM-dd").select("refund_id")
    assert ra.intersect(rb).count() == 0


@SETTINGS
@given(seconds=st.lists(st.integers(min_value=1_696_000_000, max_value=1_712_000_000), min_size=1, max_size=12),
       span=st.integers(min_value=0, max_value=3), seed=st.integers(min_value=0, max_value=10))
def test_covering_days_ignore_order_and_duplicates(spark, seconds, span, seed):
    import random

    shuffled = list(seconds) + list(seconds[: len(seconds) // 2])
    random.Random(seed).shuffle(shuffled)

    def as_df(xs):
        return spark.createDataFrame([(x,) for x in xs], "s long").select(F.timestamp_seconds("s").alias("t"))

    one = [r[0] for r in covering_days(as_df(seconds), span, "day").collect()]
    two = [r[0] for r in covering_days(as_df(shuffled), span, "day").collect()]
    assert one == two
    want = sorted({(dt.datetime.fromtimestamp(x, UTC).date() + dt.timedelta(days=d)).strftime("%Y%m%d")
                   for x in seconds for d in range(-span, span + 1)})
    assert one == want


@SETTINGS
@given(noise=st.lists(st.text(alphabet="0123456789- a", min_size=0, max_size=10), max_size=20),
       near=st.lists(st.integers(min_value=-3, max_value=200), min_size=1, max_size=20),
       start=days, span=spans)
def test_text_key_predicate_matches_python(spark, noise, near, start, span):
    from lake_export.functions.days import day_range_predicate

    lo = FIRST + dt.timedelta(days=start)
    hi = lo + dt.timedelta(days=span)
    for fmt, py in (("yyyyMMdd", "%Y%m%d"), ("yyyy-MM-dd", "%Y-%m-%d")):
        texts = list(noise) + [(FIRST + dt.timedelta(days=d)).strftime(py) for d in near]
        df = spark.createDataFrame([(t,) for t in texts], "k string")
        got = sorted(r[0] for r in df.where(day_range_predicate("k", df.schema["k"].dataType, lo, hi, fmt)).collect())
        want = []
        for t in texts:
            try:
                ok = len(t) == (8 if fmt == "yyyyMMdd" else 10) and t.strip() == t and \
                    lo <= dt.datetime.strptime(t, py).date() <= hi and \
                    all(c.isdigit() for c in t.replace("-", "")) and \
                    (fmt == "yyyyMMdd" or (t[4] == "-" and t[7] == "-"))
            except ValueError:
                ok = False
            if ok:
                want.append(t)
        assert got == sorted(want)
