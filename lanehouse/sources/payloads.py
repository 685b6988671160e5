"""Landed JSON payloads: validation by endpoint shape, and typed access to polymorphic fields.

Bodies are parsed once into Spark's VARIANT type. A side of a match may be an object, a bare
integer or absent, and ids arrive as numbers or text, so fields are read with ``try_variant_get``
and explicit type checks rather than one rigid ``from_json`` schema that would turn a mistyped
field into a silently dropped row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level JSON type each endpoint must return, by the part of the endpoint before its first '/'.
ARRAY_ENDPOINTS = ("proMatches", "heroes", "leagues", "proPlayers")
OBJECT_ENDPOINTS = ("matches", "teams", "live_config")


def endpoint_kind(c: Column | str = "endpoint") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "/", 1)


def vtype(v: Column) -> Column:
    """Variant type name: OBJECT<...>, ARRAY<...>, BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def vget(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def jnum(v: Column, path: str = "$") -> Column:
    """A JSON number at ``path`` as a whole number (fractions truncate); text and other types give NULL."""
    x = vget(v, path)
    t = vtype(x)
    return F.when((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE"),
                  F.try_variant_get(x, "$", "bigint"))


def jdouble(v: Column, path: str = "$") -> Column:
    """A JSON number at ``path`` as a double; text and other types give NULL."""
    x = vget(v, path)
    t = vtype(x)
    return F.when((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE"),
                  F.try_variant_get(x, "$", "double"))


def jint_lenient(v: Column, path: str = "$") -> Column:
    """A whole number from a JSON number or from text of digits."""
    x = vget(v, path)
    t = vtype(x)
    text = F.try_variant_get(x, "$", "string")
    return (F.when(t == "STRING", F.when(F.trim(text).rlike(r"^-?\d+$"), F.trim(text).try_cast("bigint")))
            .when((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE"),
                  F.try_variant_get(x, "$", "bigint")))


def jstr(v: Column, path: str = "$") -> Column:
    """Text at ``path``: strings as they are, numbers in decimal; objects, arrays and null give NULL."""
    x = vget(v, path)
    t = vtype(x)
    return F.when(~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID")),
                  F.try_variant_get(x, "$", "string"))


def jbool(v: Column, path: str = "$") -> Column:
    x = vget(v, path)
    return F.when(vtype(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def jarray(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def intake_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with ``endpoint_kind``, the parsed body ``v`` and ``reject_reason``.

    Reasons, first that applies: ``no_body`` (NULL or empty), ``bad_json`` (not one complete JSON
    value), ``wrong_shape`` (top-level type not the endpoint's, or a match or team object without
    its id). Valid rows have a NULL reason.
    """
    if "v" in payloads.columns and "reject_reason" in payloads.columns:
        return payloads  # already parsed and checked (a staged intake)
    kind = endpoint_kind("endpoint")
    # Each body is parsed exactly once: a generated column is a barrier the optimizer does not
    # inline, so the many field reads below work on the parsed value, not on the text.
    staged = payloads.withColumn("endpoint_kind", kind).select(
        "*", F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))))).alias("_w"))
    v = F.expr("CASE WHEN array_size(try_variant_get(_w, '$', 'array<variant>')) = 1 "
               "THEN variant_get(_w, '$[0]') END")
    staged = staged.select("*", F.explode(F.array(v)).alias("v")).drop("_w")
    first_char = F.regexp_extract(F.col("body"), r"^\s*(.)", 1)
    is_arr, is_obj = first_char == "[", first_char == "{"
    k = F.col("endpoint_kind")

    def has(p: str) -> Column:
        return jstr(F.col("v"), p).isNotNull() | is_object(vget(F.col("v"), p))

    shape_ok = (F.when(k.isin(*ARRAY_ENDPOINTS), is_arr)
                .when(k == "matches", is_obj & has("$.match_id"))
                .when(k == "teams", is_obj & (has("$.team_id") | has("$.id")))
                .when(k.isin(*OBJECT_ENDPOINTS), is_obj)
                .otherwise(F.lit(True)))
    reason = (F.when(F.col("body").isNull() | (F.col("body") == ""), "no_body")
              .when(F.col("v").isNull(), "bad_json")
              .when(~shape_ok, "wrong_shape"))
    return staged.withColumn("reject_reason", reason)


def valid_payloads(payloads: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    df = intake_payloads(payloads)
    df = df.where(F.col("reject_reason").isNull())
    if kinds:
        df = df.where(F.col("endpoint_kind").isin(*kinds))
    return df
