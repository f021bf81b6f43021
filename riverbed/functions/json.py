"""JSON texts that hold exactly one value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_value(text: Column) -> Column:
    """The value of a JSON text as a VARIANT, null unless the text is one value and nothing else.

    The parser stops at the end of the first value and ignores what follows. So the text is
    parsed as the first of two array members, the second being its own hash: only if nothing
    but white space follows the value does the array end as written.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == mark, F.variant_get(p, "$[0]", "variant")))
    return whole[0]
