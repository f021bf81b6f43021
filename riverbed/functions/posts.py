"""Decoding feed messages into posts.

A message is a post when it parses as JSON, is an object, and its ``text`` member
is a JSON string. The message is parsed once into a VARIANT; each member is read
from it with a type check, so a number where text belongs, an id that is not an
integer or a time in another form gives null instead of a coerced value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.json import one_value

# An ISO-8601 instant: date, T, time with optional fraction, then Z or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def message_variant(value: Column) -> Column:
    """The message as a VARIANT, null unless it is one well-formed JSON value."""
    return one_value(value)


def member_type(doc: Column, path: str) -> Column:
    """Variant type name of a member (``STRING``, ``BIGINT``, ...), null when absent."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def post_fields(doc: Column) -> dict[str, Column]:
    """``is_post``, ``id``, ``ts`` and ``text`` of a message parsed by ``message_variant``.

    Pass ``doc`` as a column computed in an earlier projection, so that each
    message is parsed once for all fields.
    """
    is_post = F.coalesce(member_type(doc, "$.text") == "STRING", F.lit(False))
    ts_text = F.when(member_type(doc, "$.ts") == "STRING", F.variant_get(doc, "$.ts", "string"))
    return {
        "is_post": is_post,
        "id": F.when(member_type(doc, "$.id") == "BIGINT", F.variant_get(doc, "$.id", "bigint")),
        "ts": F.when(ts_text.rlike(ISO_INSTANT), ts_text.try_cast("timestamp")),
        "text": F.variant_get(doc, "$.text", "string"),
    }
