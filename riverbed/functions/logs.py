"""The combined access-log grammar and request-time parsing as column expressions.

A line is accepted only when the whole text matches; ``rlike`` searches, so the
pattern is anchored with ``\\A`` and ``\\z``. Each field is one capture group, and a
job asks only for the fields it uses, so Catalyst prunes the other extractions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combined log format: ip client user [time zone] "request" status bytes "referer" "agent".
# The ip is a dotted quad or absent (its following space is still required).
LOG_PATTERN = (
    r'\A((?:\d{1,3}\.){3}\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)

# Capture groups of LOG_PATTERN, in order.
LOG_FIELDS = ("ip", "client", "user", "time_raw", "request", "status", "bytes", "referer", "agent")

# Request time inside the brackets, e.g. 10/Oct/2000:13:55:36, and its zone offset, e.g. -0700.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
OFFSET_PATTERN = r"^[+-]\d{4}$"


# Joins the captured groups of one match; a line holding this character takes the slow path.
SEPARATOR = "\u0000"


def log_groups(line: Column, names: Sequence[str]) -> Column:
    """The requested groups of a matching line from one regex evaluation, as an array.

    One anchored ``regexp_replace`` rewrites a matching line into its requested
    groups, each preceded by a separator, and ``split`` takes them apart: the
    result is ``["", g1, g2, ...]``. A line that does not match comes back
    unchanged, so the array has one element.
    """
    groups = [LOG_FIELDS.index(name) + 1 for name in names]
    replacement = "".join(SEPARATOR + f"${g}" for g in groups) or SEPARATOR
    return F.split(F.regexp_replace(line, LOG_PATTERN, replacement), SEPARATOR)


def log_fields(line: Column, names: Sequence[str],
               groups: Column | None = None) -> tuple[Column, dict[str, Column]]:
    """``matched`` and the requested grammar fields of ``line``.

    ``groups`` is ``log_groups(line, names)``; pass it as a column computed in an
    earlier projection so the regex runs once per line for all fields. A line
    that already contains the separator is parsed field by field instead, so the
    result is exact for any input. The ip group is optional; an absent one
    extracts as ``""`` and is turned into null. All fields are null when the
    line does not match.
    """
    groups = log_groups(line, names) if groups is None else groups
    clean = F.instr(line, SEPARATOR) == 0
    slow_matched = line.rlike(LOG_PATTERN)
    matched = F.coalesce(F.when(clean, F.size(groups) > 1).otherwise(slow_matched), F.lit(False))
    fields = {}
    for i, name in enumerate(names):
        slow = F.when(slow_matched, F.regexp_extract(line, LOG_PATTERN, LOG_FIELDS.index(name) + 1))
        value = F.when(clean, F.get(groups, i + 1)).otherwise(slow)
        fields[name] = F.nullif(value, F.lit("")) if name == "ip" else value
    return matched, fields


def log_matched(line: Column) -> Column:
    """True when the whole line matches the grammar (false for null)."""
    return log_fields(line, [])[0]


def log_field(line: Column, name: str) -> Column:
    """Text of one grammar field; null when the line does not match."""
    return log_fields(line, [name])[1][name]


def log_time(time_raw: Column, honor_offset: bool = False) -> Column:
    """Request instant from a bracketed time field such as ``[02/Mar/2026:10:00:00 -0600]``.

    The text up to the first space must be exactly ``dd/MMM/yyyy:HH:mm:ss`` with an
    English month and a real calendar time; anything else, or no space at all,
    gives null. By default the zone offset is discarded and the clock time is read
    as UTC. With ``honor_offset`` the rest must be ``+hhmm`` or ``-hhmm`` and the
    result is the true instant.

    ``time_raw`` is referenced once: when a filter on the result is pushed into
    the scan, the field extraction it stands for is repeated only once.
    """
    if honor_offset:
        text = F.regexp_replace(time_raw, r"^\[([^ ]*) ([+-]\d{4})\]$", "$1 $2")
    else:
        text = F.regexp_replace(time_raw, r"^\[([^ ]*) .*\]$", "$1 +0000")
    # A field without the expected shape is left as it was and fails to parse.
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT + " Z"))


def line_time(line: Column, honor_offset: bool = False) -> Column:
    """Request instant of a raw log line (null when unmatched or unreadable)."""
    return log_time(log_field(line, "time_raw"), honor_offset)
