"""Review messages: the wire schema, JSON parsing, validity checks and rounding.

Parsing is permissive, as for a stream that must not stop on one bad message:
empty or blank text gives a null review, malformed JSON a review of nulls, and a
field of the wrong type (a rating in quotes, an id too large for an int) nulls
that field only. Validity is checked separately, by parsing into a VARIANT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.json import one_value

# The fifteen fields of a review message, all nullable.
REVIEW_SCHEMA = T.StructType([
    T.StructField("marketplace", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_parent", T.IntegerType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("star_rating", T.IntegerType()),
    T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("total_votes", T.IntegerType()),
    T.StructField("vine", T.StringType()),
    T.StructField("verified_purchase", T.StringType()),
    T.StructField("review_headline", T.StringType()),
    T.StructField("review_body", T.StringType()),
    T.StructField("review_date", T.TimestampType()),
])

REVIEW_FIELDS = [f.name for f in REVIEW_SCHEMA.fields]

# Zone-less review dates are read as UTC, whatever the session zone.
JSON_OPTIONS = {"timeZone": "UTC"}


def decode(value: Column) -> Column:
    """Message bytes as UTF-8 text, byte for byte."""
    return value.cast("string")


def parse_review(text: Column, status: Column, fields: Sequence[str] = REVIEW_FIELDS) -> Column:
    """The review struct of a JSON text with ``fields`` (see the module notes for bad input).

    ``status`` is the text's ``message_status``: a malformed text gives a struct of nulls,
    whatever could be read of it.
    """
    schema = T.StructType([f for f in REVIEW_SCHEMA if f.name in fields])
    return F.from_json(F.when(status == "malformed", F.lit("{}")).otherwise(text), schema, JSON_OPTIONS)


def message_status(text: Column) -> Column:
    """``null``, ``empty`` (empty or white space), ``ok`` (a JSON object) or ``malformed``."""
    is_object = F.coalesce(F.schema_of_variant(one_value(text)).startswith("OBJECT"), F.lit(False))
    return (F.when(text.isNull(), F.lit("null"))
            .when(text.rlike(r"^\s*$"), F.lit("empty"))
            .when(is_object, F.lit("ok"))
            .otherwise(F.lit("malformed")))


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, computed exactly.

    Integer arithmetic avoids the binary error of a double mean (3.665 stored as
    3.66499... would round down). Null when ``count`` is 0.
    """
    scale = 10 ** places
    n = count.cast("long")
    a = F.abs(total.cast("long")) * (2 * scale) + n
    b = n * 2
    q = (a - F.pmod(a, b)) / b
    return F.when(n > 0, F.signum(total) * q / F.lit(float(scale)))
