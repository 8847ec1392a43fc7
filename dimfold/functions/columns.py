"""Reusable column expressions.

Everything here returns a ``Column`` built from Spark's own functions so that it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Quality bands of the actors dimension: a mean rating strictly above the
# bound earns the class; anything rated at or below 6 is 'bad'.
QUALITY_BANDS = [("star", 8), ("good", 7), ("average", 6)]
QUALITY_CLASSES = ["star", "good", "average", "bad"]

# Markers in a box-score comment: did not play, did not dress, not with team.
ABSENCE_MARKERS = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

# Allowed box-score start positions (NULL means a bench player).
START_POSITIONS = ["G", "F", "C"]

# Minutes text: 'A', 'A:B' or 'A:B:...', A and B unsigned integers padded by spaces.
MINUTES_PATTERN = r"^ *[0-9]+ *(: *[0-9]+ *(:[\s\S]*)?)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def is_valid_event_time(c: Column | str) -> Column:
    """True when the text has the event-time form and its first ten characters name a day."""
    c = as_col(c)
    return c.isNotNull() & c.rlike(EVENT_TIME_PATTERN) & F.substring(c, 1, 10).try_cast("date").isNotNull()


def is_typed_event_time(c: Column | str) -> Column:
    """A valid event time that also converts to a timestamp (a real time of day)."""
    c = as_col(c)
    return is_valid_event_time(c) & c.try_cast("timestamp_ntz").isNotNull()


def event_day(c: Column | str) -> Column:
    """The calendar day named by the first ten characters (NULL if invalid)."""
    c = as_col(c)
    return F.when(is_valid_event_time(c), F.substring(c, 1, 10).try_cast("date"))


def event_timestamp(c: Column | str) -> Column:
    """The instant as a zone-less timestamp (NULL if it has no valid form or time)."""
    c = as_col(c)
    return F.when(is_valid_event_time(c), c.try_cast("timestamp_ntz"))


def quality_class(rating_sum: Column, rated_count: Column) -> Column:
    """Band the exact mean ``rating_sum / rated_count``; NULL when nothing is rated.

    The mean is never materialised: ``sum > bound * count`` compares exactly, so a
    mean of exactly 8 is 'good', not 'star'.
    """
    banded = None
    for name, bound in QUALITY_BANDS:
        cond = rating_sum > F.lit(bound) * rated_count
        banded = F.when(cond, F.lit(name)) if banded is None else banded.when(cond, F.lit(name))
    return F.when(rated_count > 0, banded.otherwise(F.lit("bad")))


def has_marker(comment: Column | str, marker: str) -> Column:
    """Case-sensitive substring test that is false, not NULL, on a NULL comment."""
    return F.coalesce(F.instr(as_col(comment), marker) > 0, F.lit(False))


def minutes_played(text: Column | str) -> Column:
    """'MM:SS' as minutes (MM + SS / 60); 'MM' alone has no seconds.

    Both parts are trimmed of spaces and must be unsigned integers; anything
    else, and NULL, gives NULL.
    """
    t = as_col(text)
    parts = F.split(t, ":")
    a = F.trim(F.try_element_at(parts, F.lit(1)))
    b = F.trim(F.try_element_at(parts, F.lit(2)))
    a_ok = a.rlike("^[0-9]+$")
    b_ok = b.isNull() | b.rlike("^[0-9]+$")
    a_num = a.try_cast("double")
    b_num = F.coalesce(b.try_cast("double"), F.lit(0.0))
    return F.when(t.isNotNull() & a_ok & b_ok, a_num + b_num / F.lit(60.0)).cast("float")


def is_loadable_minutes(text: Column | str) -> Column:
    """NULL or a minutes text that ``minutes_played`` can read."""
    t = as_col(text)
    return t.isNull() | t.rlike(MINUTES_PATTERN)


def json_object(*cols: Column | str) -> Column:
    """A JSON object of the given (aliased) columns, NULL values kept as null."""
    return F.to_json(F.struct(*[as_col(c) for c in cols]), {"ignoreNullFields": "false"})


def bits32(value: Column | str) -> Column:
    """A number's low 32 bits as 32 binary digits, most significant first."""
    return F.lpad(F.bin(as_col(value).bitwiseAND(F.lit(0xFFFFFFFF))), 32, "0")


def typed_empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def row_digest(columns: list[str]) -> Column:
    """256-bit digest of a row's values; rows that differ anywhere, NULL from '' included, have different ones."""
    texts = (F.col(f"`{c}`").cast("string") for c in columns)
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))
