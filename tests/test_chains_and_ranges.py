"""Retry chains and range overlaps compared with brute-force walks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lake_export.operators.chains import resolve_chains
from lake_export.operators.ranges import overlapping_pairs
from lake_export.plans import payments


def brute_chains(edges: dict):
    out = {}
    for start in edges:
        seen, node, steps = {start}, start, 0
        while True:
            parent = edges[node]
            if parent is None:
                out[start] = (node, steps, False)
                break
            if parent not in edges:
                out[start] = (node, steps, True)
                break
            if parent in seen:
                out[start] = (None, None, True)
                break
            seen.add(parent)
            node, steps = parent, steps + 1
    return out


def test_made_up_chains(spark):
    rng = random.Random(7)
    edges = {}
    # A long chain (many doubling rounds), a cycle with a tail, broken links and roots.
    for i in range(1, 301):
        edges[i] = i - 1 if i > 1 else None
    edges.update({1001: 1002, 1002: 1003, 1003: 1001, 1004: 1003, 1005: 1004})
    edges.update({2001: 9999, 2002: 2001, 2003: 2002})
    edges.update({3000 + k: rng.choice([None, *range(1, 301)]) for k in range(50)})
    edges[4000] = 4000
    rows = [(k, v, 2) for k, v in edges.items()] + [(5, 4, 2)]  # a repeated row
    # Other rows of an attempt lack the parent or name another one; the latest that names one counts.
    rows += [(5, None, 3), (6, 250, 1), (7, 8, None)]
    df = spark.createDataFrame(rows, "payment_id long, retry_of long, change_seq int")
    got = {r["payment_id"]: (r["root_payment_id"], r["depth"], r["broken"])
           for r in resolve_chains(df).collect()}
    assert got == brute_chains(edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_chains_match_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    edges = {}
    log = spark.read.parquet(f"{root}/payments.parquet").orderBy("change_seq", ascending=False)
    for pid, parent in log.select("payment_id", "retry_of").collect():
        if edges.get(pid) is None:
            edges[pid] = parent
    got = {r["payment_id"]: (r["root_payment_id"], r["depth"], r["broken"])
           for r in payments.retry_chains(spark, root).collect()}
    assert got == brute_chains(edges)


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(3)
    base = dt.date(2024, 1, 1)
    ranges = []
    for i in range(120):
        lo = base + dt.timedelta(days=rng.randint(0, 40))
        ranges.append((rng.choice(["x", "y", "z"]), i, lo, lo + dt.timedelta(days=rng.randint(0, 9))))
    ranges.append(("x", 500, base, base))
    ranges.append(("x", 501, base, base))  # identical windows pair up too
    df = spark.createDataFrame(ranges, "g string, id long, lo date, hi date")
    got = {(r["g"], r["id_a"], r["id_b"]): r["overlap_days"]
           for r in overlapping_pairs(df, "g", "id", "lo", "hi").collect()}
    want = {}
    for g1, a, lo1, hi1 in ranges:
        for g2, b, lo2, hi2 in ranges:
            if g1 == g2 and a < b and max(lo1, lo2) <= min(hi1, hi2):
                want[(g1, a, b)] = (min(hi1, hi2) - max(lo1, lo2)).days + 1
    assert got == want
