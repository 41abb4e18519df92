"""JSON path extraction compared with a plain-Python reader of the same rules."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from lake_export.functions.json_fields import extract_json_strings, extract_json_typed


class _Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def parse(text):
    if text is None:
        return None, False
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal,
                          parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))), True
    except (ValueError, _Duplicate):
        return None, False


MISSING = object()


def walk(doc, path):
    node = doc
    for key in path.split("."):
        if not isinstance(node, dict) or key not in node:
            return MISSING
        node = node[key]
    return node


def decimal_text(d: Decimal) -> str:
    t = format(d, "f")
    if "." in t:
        t = t.rstrip("0").rstrip(".")
    return "0" if t in ("-0", "") else t


def text_of(node):
    if node is MISSING or node is None or isinstance(node, (dict, list)):
        return None
    if isinstance(node, bool):
        return "true" if node else "false"
    if isinstance(node, Decimal):
        return decimal_text(node)
    return str(node)


def typed_of(node, kind):
    if node is MISSING or node is None:
        return None
    if kind == "string":
        return node if isinstance(node, str) else None
    if kind == "bigint":
        ok = isinstance(node, (int, Decimal)) and not isinstance(node, bool) and node == int(node) and -2**63 <= node < 2**63
        return int(node) if ok else None
    if kind == "boolean":
        return node if isinstance(node, bool) else None
    raise ValueError(kind)


# Made-up attribute documents for the test, covering each rule.
EDGE_DOCS = [
    '{"a":{"b":"x"}}', '{"a":{"b":"{x"}}', '{"a":{"b":5}}', '{"a":{"b":1.50}}', '{"a":{"b":true}}',
    '{"a":{"b":{"c":1}}}', '{"a":{"b":[1]}}', '{"a":[{"b":"x"}]}', '{"a":{"b":1,"b":2}}',
    '{"a":{"b":null}}', '{}', 'bad', None, '', '{"a":{"b":"  padded "}}', '{"a":{"b":1e3}}',
    '{"x":{"y":1,"y":2},"a":{"b":"ok"}}', '{"a":{"b":"emoji \\ud83d\\ude00"}}',
]

EDGE_EXPECTED = ["x", "{x", "5", "1.5", "true", None, None, None, None, None, None, None, None, None,
                 "  padded ", "1000", None, "emoji \U0001F600"]


def test_edge_documents(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_DOCS)), "id long, doc string")
    out = {r["id"]: r["a_b"] for r in extract_json_strings(df, "doc", ["a.b"], ["id"]).collect()}
    assert [out[i] for i in range(len(EDGE_DOCS))] == EDGE_EXPECTED


def test_typed_never_converts_between_kinds(spark):
    # Made-up gateway responses for the test.
    docs = ['{"latency_ms":"123","card":{"three_ds":1}}', '{"latency_ms":12,"card":{"three_ds":true}}',
            '{"latency_ms":12.5,"card":{"three_ds":"true"}}', '{"latency_ms":[1],"card":null}']
    df = spark.createDataFrame(list(enumerate(docs)), "id long, doc string")
    out = extract_json_typed(df, "doc", [("latency_ms", "bigint", "l"), ("card.three_ds", "boolean", "t")],
                             ["id"]).orderBy("id").collect()
    assert [(r["l"], r["t"]) for r in out] == [(None, None), (12, True), (None, None), (None, None)]


def test_whole_numbers_fit_however_written(spark):
    # Made-up numbers for the test.
    numbers = {"12": 12, "12.0": 12, "1.2e1": 12, "1e2": 100, "-0.0": 0, "12.5": None, "1e-1": None, "1e19": None,
               "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "1e400": None}
    df = spark.createDataFrame([(n, f'{{"n":{n}}}') for n in numbers], "id string, doc string")
    rows = extract_json_typed(df, "doc", [("n", "bigint", "long"), ("n", "int", "int")], ["id"]).collect()
    assert {r["id"]: r["long"] for r in rows} == numbers
    assert {r["id"]: r["int"] for r in rows} == {n: v if v is not None and v < 2**31 else None for n, v in numbers.items()}
