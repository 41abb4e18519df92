"""JSON text columns read by dotted key paths, with Spark's variant type.

A document is parsed once per row with ``try_parse_json``; invalid JSON and
documents that repeat a key inside any object parse to NULL. Paths are object
keys split on dots, with no index or escape syntax, so a path that crosses an
array finds nothing. Values are told apart by ``schema_of_variant`` so that a
container never passes as a scalar and a number never passes as a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_path(path: str) -> str:
    keys = path.split(".")
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


_END = "#end"


def parse_json(text: Column | str) -> Column:
    """Variant of a JSON text; NULL for invalid text, repeated keys, empty or NULL input."""
    c = F.col(text) if isinstance(text, str) else text
    # The parser ignores what follows a complete value. Inside an array, such a rest moves or
    # hides the end mark, which must be the second and last element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == _END) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def node_at(doc: Column, path: str) -> Column:
    """The variant found at a dotted path (NULL when a key is missing)."""
    return F.try_variant_get(doc, _json_path(path), "variant")


def node_kind(node: Column) -> Column:
    """``scalar``, ``container`` or NULL (missing or JSON null) for a variant node."""
    t = F.schema_of_variant(node)
    return (F.when(node.isNull() | (t == "VOID"), F.lit(None).cast("string"))
             .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit("container"))
             .otherwise(F.lit("scalar")))


def _plain_double(node: Column) -> Column:
    """A JSON double as plain decimal text without trailing zeros (1e3 gives 1000)."""
    text = F.try_variant_get(node, "$", "double").cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d+)\.(\d*?)0*(?:E(-?\d+))?$", i)
    digits, exponent = F.concat(part(2), part(3)), F.coalesce(F.try_to_number(part(4), F.lit("S99999")).cast("int"), F.lit(0))
    # Where the point goes, counted from the first digit; zeros fill up to it on either side.
    point = F.length(part(2)) + exponent
    padded = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    at = F.greatest(point, F.lit(1))
    plain = F.concat(part(1), F.substring(padded, F.lit(1), at), F.lit("."), F.substring(padded, at + 1, F.length(padded)))
    return F.when(digits != "", F.regexp_replace(plain, r"\.$", "")).otherwise(text)


def _node_text(node: Column) -> Column:
    """Text of a scalar node; NULL for any other."""
    kind = F.schema_of_variant(node)
    text = F.when(kind.isin("DOUBLE", "FLOAT"), _plain_double(node)) \
            .otherwise(F.try_variant_get(node, "$", "string"))
    return F.when(node_kind(node) == "scalar", text)


def scalar_text(doc: Column, path: str) -> Column:
    """Text of the scalar at ``path``: strings as they are, numbers in shortest decimal
    form (12.50 gives 12.5), booleans ``true``/``false``; NULL for containers, JSON
    null and missing paths."""
    return _node_text(node_at(doc, path))


def typed_value(doc: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` when its JSON type fits ``type_name``, else NULL.

    A JSON string fits ``string``; true or false fits ``boolean``; JSON numbers fit fractional
    types. A number without a fraction fits integral types however it is written: 12, 12.0 and
    1.2e1 are all 12. Numbers beyond the type's range give NULL. Nothing is converted between
    kinds (the text "123" is not a number).
    """
    node = node_at(doc, path)
    t = F.schema_of_variant(node)
    target = type_name.lower()
    if target == "string":
        fits = t == "STRING"
    elif target in ("bigint", "int", "smallint", "tinyint", "long", "integer"):
        number = F.try_variant_get(node, "$", "double")
        whole = t.isin("DOUBLE", "FLOAT") & (number == F.rint(number)) & (F.abs(number) < 2.0 ** 63)
        fits = t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$") | whole
    elif target == "boolean":
        fits = t == "BOOLEAN"
    elif target in ("double", "float") or target.startswith("decimal"):
        fits = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    elif target in ("date", "timestamp"):
        fits = t == "STRING"
    else:
        raise ValueError(f"unsupported target type {type_name!r}")
    return F.when(fits, F.try_variant_get(node, "$", type_name))


def column_name(path: str) -> str:
    """Output column name of a dotted path: dots become underscores."""
    return path.replace(".", "_")


def extract_json_strings(df: DataFrame, json_col: str, paths: list[str],
                         keep: list[str]) -> DataFrame:
    """Text columns, one per path, next to the ``keep`` columns; never an error.

    All paths share one expression over an array of nodes: a copy for each path would exceed
    what Spark can compile.
    """
    doc = parse_json(json_col)
    staged = df.select(*keep, doc.alias("_doc"))
    texts = F.transform(F.array(*[node_at(F.col("_doc"), p) for p in paths]), _node_text)
    return staged.select(*keep, texts.alias("_texts")).select(
        *keep, *[F.col("_texts")[i].alias(column_name(p)) for i, p in enumerate(paths)])


def extract_json_typed(df: DataFrame, json_col: str, fields: list[tuple[str, str, str]],
                       keep: list[str]) -> DataFrame:
    """Typed columns from ``(path, type, name)`` triples, NULL where the value doesn't fit."""
    doc = parse_json(json_col)
    staged = df.select(*keep, doc.alias("_doc"))
    return staged.select(*keep, *[typed_value(F.col("_doc"), p, t).alias(n) for p, t, n in fields])


def json_path_profile(df: DataFrame, json_col: str, paths: list[str]) -> DataFrame:
    """Per path, how many rows hold a scalar, a container, or nothing there."""
    doc = parse_json(json_col)
    staged = df.select(doc.alias("_doc"))
    kinds = staged.select(*[node_kind(node_at(F.col("_doc"), p)).alias(f"k{i}")
                            for i, p in enumerate(paths)])
    aggs = []
    for i in range(len(paths)):
        k = F.col(f"k{i}")
        aggs += [F.count_if(k == "scalar").alias(f"s{i}"),
                 F.count_if(k == "container").alias(f"c{i}"),
                 F.count_if(k.isNull()).alias(f"e{i}")]
    wide = kinds.agg(*aggs)
    stack = ", ".join(f"'{p}', s{i}, c{i}, e{i}" for i, p in enumerate(paths))
    return wide.selectExpr(f"stack({len(paths)}, {stack}) as (path, scalar_rows, container_rows, empty_rows)")
