"""JSON encoding and permissive decoding of posts as topic payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions.json_kinds import end_mark, quote_numbers
from postlake.schemas import INT_FIELDS, POST_FIELDS, POST_SCHEMA

# to_json options for ASCII-only payloads: non-ASCII characters become \uXXXX
# escapes, and null fields are written rather than left out.
ASCII_JSON_OPTIONS = {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "false"}


def encode_post(fields: list[str] | None = None) -> Column:
    """One post as an ASCII-only JSON object (binary), fields in post order."""
    cols = fields or POST_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), ASCII_JSON_OPTIONS).cast("binary")


def decode_post_permissive(value: Column) -> Column:
    """Decode a binary payload under the post schema, permissively.

    Members match by exact name; a string field takes any non-null value as
    its JSON text, numbers as written; an int field takes a JSON integer within
    32 bits, else null. A payload that is null, empty or anything but one JSON
    object gives all-null fields.
    """
    text = value.cast("string")
    strings = [f for f in POST_FIELDS if f not in INT_FIELDS]

    def fields(p: Column, written: Column) -> Column:
        as_written = lambda f: F.when(~p[f].rlike(r"^[\[{]"), written[f])
        return F.struct(*[(F.coalesce(as_written(f), p[f]) if f in strings else p[f]).alias(f) for f in POST_FIELDS])

    both = F.struct(
        _only_object(text, POST_SCHEMA).alias("plain"),
        F.from_json(quote_numbers(text), ", ".join(f"{f} string" for f in strings)).alias("written"),
    )
    return F.transform(F.array(both), lambda b: fields(b["plain"], b["written"]))[0]


def _only_object(text: Column, schema: T.StructType) -> Column:
    """``text`` decoded if it is one whole object; the parser itself ignores what follows a value.

    So the text is decoded as the first element of an array whose second element is an end mark.
    """
    marked = F.from_json(F.concat(F.lit('['), text, F.lit(',{"unique_id":"'), end_mark(text), F.lit('"}]')), T.ArrayType(schema))
    return F.transform(F.array(marked), lambda a: F.when(F.get(a, F.lit(1))["unique_id"] == end_mark(text), F.get(a, F.lit(0))))[0]


def flatten_post(decoded: Column) -> list[Column]:
    """The decoded struct's fields as top-level columns (the envelope dropped)."""
    return [decoded.getField(f).alias(f) for f in POST_FIELDS]
