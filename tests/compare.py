"""Row-set comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, bool) or v is None:
        return v
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    s_cols, s = spark_rows(df)
    d_cols, d = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} rows only in SQL, e.g. {list(only_d)[:3]}")
