"""Typing JSON payloads against the post contract, with Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` (null when empty or not
valid JSON).  Each member is then classified by its JSON kind, which decides
whether the contract accepts it and how it is typed:

* string fields take a JSON string as is, or a JSON number as its text;
* ``index`` and ``downloaded`` take a JSON integer, or a string of an
  optional '-' and ASCII digits, when the value fits in signed 32 bits.

The work is staged in projections (members; their type names, text and int
value; numbers as written; then kinds), each referencing the previous one's
columns several times, so Spark computes every member once and keeps the
generated code small enough for whole-stage code generation.

Parsing normalises numbers (``1.50`` becomes 1.5). Where a member's number may
have been changed, and only there, its text is read again from the payload.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import INT_FIELDS, POST_FIELDS

# A digit string that the contract reads as an integer.
DIGITS = r"^-?[0-9]+\z"
# Everything up to the next number outside strings, then that number.
_NEXT_NUMBER = r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
# A number that parsing may write differently: a fraction, an exponent, a negative zero, or over 18 digits.
_REWRITTEN = r"[\s:,\[]-?(?:[0-9]++[.eE]|[0-9]{19})|[\s:,\[]-0"


def allow_repeated_members(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a member (valid JSON); the last one counts.

    Spark reads the setting when it resolves a parsing expression, so call this before building one.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def quote_numbers(text: Column) -> Column:
    """JSON text with each number turned into a string of its characters; null unless parsing may rewrite a number."""
    return F.when(text.rlike(_REWRITTEN), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))


def end_mark(text: Column) -> Column:
    """A mark that ``text`` doesn't hold, since it is made from all of it."""
    return F.md5(text)


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for null, empty or invalid text.

    The parser ignores what follows a value. So the text is parsed as the first element of an array that goes on with
    an end mark. Only if the text is one whole value, the mark comes second.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end_mark(text), F.lit('"]')))
    get = lambda v, i, kind: F.try_variant_get(v, f"$[{i}]", kind)
    one = lambda v: F.when(get(v, 1, "string") == end_mark(text), get(v, 0, "variant"))
    return F.transform(F.array(marked), one)[0]


def kind(v: Column, written: Column) -> Column:
    """JSON kind of a VARIANT value: 'string', 'integer' (a number without fraction or exponent), 'number' (any other),
    'boolean', 'null', 'array' or 'object'; null when the value is absent.

    ``written`` is a number's text where parsing may have rewritten it (:func:`quote_numbers`), else null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(_is_number(s), F.when(F.coalesce(written.rlike(DIGITS), s.isin(*_INTEGER_TYPES)), "integer").otherwise("number"))
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
    )


def member(v: Column, name: str) -> Column:
    """Top-level member ``name`` (exact, case-sensitive match) as a VARIANT."""
    return F.try_variant_get(v, f"$.{name}", "variant")


_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A valid JSON text is an object exactly when its first non-blank character is '{'.
_OBJECT_TEXT = r"^[ \t\n\r]*\{"


def with_members(df: DataFrame, text: str, fields: list[str] = POST_FIELDS) -> DataFrame:
    """Parse the JSON column ``text`` and add helper columns for the contract checks.

    ``_v``: the parsed payload, null if malformed; ``_obj``: the payload is a JSON object; for each field f: ``_t_f`` (VARIANT
    type name of the member, null when absent), ``_s_f`` (its text, numbers as
    written) and, for int fields, ``_i_f`` (its 32-bit value) and ``_d_f`` (a
    digit string). Remove them with :func:`drop_helpers` once the typed columns
    are selected.
    """
    allow_repeated_members(df.sparkSession)
    staged = df.withColumn("_v", parse(F.col(text))).select(
        "*",
        (F.col("_v").isNotNull() & F.col(text).rlike(_OBJECT_TEXT)).alias("_obj"),
        *[member(F.col("_v"), f).alias(f"_m_{f}") for f in fields],
    )
    staged = staged.select(
        *[c for c in staged.columns if not c.startswith("_m_")],
        *[F.schema_of_variant(F.col(f"_m_{f}")).alias(f"_t_{f}") for f in fields],
        *[F.try_variant_get(F.col(f"_m_{f}"), "$", "string").alias(f"_s_{f}") for f in fields],
        *[F.try_variant_get(F.col(f"_m_{f}"), "$", "int").alias(f"_i_{f}") for f in fields if f in INT_FIELDS],
    )
    rewritten = [_is_number(F.col(f"_t_{f}")) & (~F.col(f"_t_{f}").isin(*_INTEGER_TYPES) | (F.col(f"_s_{f}") == "0")) for f in fields]
    written = F.from_json(quote_numbers(F.col(text)), ", ".join(f"{f} string" for f in fields))
    staged = staged.withColumn("_written", F.when(reduce(or_, rewritten), written))
    staged = staged.select(
        *[c for c in staged.columns if c != "_written" and not c.startswith("_s_")],
        *[
            F.when(_is_number(F.col(f"_t_{f}")), F.coalesce(F.col(f"_written.{f}"), F.col(f"_s_{f}"))).otherwise(F.col(f"_s_{f}")).alias(f"_s_{f}")
            for f in fields
        ],
    )
    return staged.select(
        "*",
        *[
            ((F.col(f"_t_{f}") == "STRING") & F.col(f"_s_{f}").rlike(DIGITS)).alias(f"_d_{f}")
            for f in fields
            if f in INT_FIELDS
        ],
        *[problem(f).alias(f"_p_{f}") for f in fields],
    )


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c[:3] in ("_t_", "_s_", "_i_", "_d_", "_p_") or c in ("_obj", "_v")])


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _is_integer(t: Column, s: Column) -> Column:
    """A JSON number without fraction or exponent, by its text as written."""
    return _is_number(t) & s.rlike(DIGITS)


def typed(name: str) -> Column:
    """Field ``name`` typed by the contract rules (needs :func:`with_members`)."""
    t, s = F.col(f"_t_{name}"), F.col(f"_s_{name}")
    if name in INT_FIELDS:
        return (
            F.when(_is_integer(t, s), F.col(f"_i_{name}"))
            .when(F.col(f"_d_{name}"), s.try_cast("int"))
            .alias(name)
        )
    return F.when((t == "STRING") | _is_number(t), s).alias(name)


def typed_fields(fields: list[str] = POST_FIELDS) -> list[Column]:
    return [typed(f) for f in fields]


def problem(name: str) -> Column:
    """Why field ``name`` fails the contract: 'missing', 'type', 'range' or null."""
    t, s = F.col(f"_t_{name}"), F.col(f"_s_{name}")
    missing = t.isNull() | (t == "VOID")
    if name not in INT_FIELDS:
        return F.when(missing, "missing").when(~((t == "STRING") | _is_number(t)), "type")
    digits = (t == "STRING") & s.rlike(DIGITS)
    return (
        F.when(missing, "missing")
        .when(_is_integer(t, s), F.when(F.col(f"_i_{name}").isNull(), "range"))
        .when(digits, F.when(s.try_cast("int").isNull(), "range"))
        .otherwise("type")
    )


def verdict() -> tuple[Column, Column]:
    """(reason, field) of the contract verdict (needs :func:`with_members`).

    reason is 'malformed' (null, empty or invalid JSON), 'not_object', or the
    first failing field's 'missing' / 'type' / 'range', in post order; both
    are null when the payload is accepted.
    """
    first_field = F.lit(None).cast("string")
    for name in reversed(POST_FIELDS):
        first_field = F.when(F.col(f"_p_{name}").isNotNull(), F.lit(name)).otherwise(first_field)
    reason = (
        F.when(F.col("_v").isNull(), "malformed")
        .when(~F.col("_obj"), "not_object")
        .otherwise(F.coalesce(*[F.col(f"_p_{name}") for name in POST_FIELDS]))
    )
    field = F.when(F.col("_obj"), first_field)
    return reason.alias("reason"), field.alias("field")


def string_key(name: str = "unique_id") -> Column:
    """The member ``name`` when it is a JSON string, else null (needs :func:`with_members`)."""
    return F.when(F.col("_obj") & (F.col(f"_t_{name}") == "STRING"), F.col(f"_s_{name}"))
