"""Column expressions that type raw export text: scores and response dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"^[\s\x{A0}]+|[\s\x{A0}]+$"


def trim_space(c: Column) -> Column:
    """Trim Unicode white space (``trim`` alone leaves tabs and line breaks)."""
    return F.regexp_replace(c, "(?U)" + _TRIM, "")


def is_placeholder(c: Column) -> Column:
    """Is the text only a ``-``, with or without white space around it? Long texts are told apart by their first letter."""
    return c.rlike(r"(?U)^[\s\x{A0}]*-[\s\x{A0}]*\z")


def coerce_score(c: Column) -> Column:
    """Raw score text to int.

    NULL, ``-`` and anything that is not a plain decimal number (optional sign,
    digits, optional point and digits) give NULL; numbers are truncated toward
    zero. There is no range check: ``'11'`` gives 11. Values beyond the int
    range give NULL.
    """
    t = trim_space(c)
    integer_part = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.[0-9]+)?$", 1)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), integer_part.try_cast("int"))


# Response date formats accepted, in the order they are tried:
# yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd, dd/MM/yyyy HH:mm, dd/MM/yyyy.
DATE_FORMATS = [
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", ("y", "m", "d", "H", "M", "S")),
    (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$", ("y", "m", "d", "H", "M", "S")),
    (r"^(\d{4})-(\d{2})-(\d{2})$", ("y", "m", "d")),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", ("d", "m", "y", "H", "M")),
    (r"^(\d{2})/(\d{2})/(\d{4})$", ("d", "m", "y")),
]


def parse_response_date(c: Column, formats: list | None = None) -> Column:
    """Response date text to ``timestamp_ntz``, to the second.

    Each format is a whole-text pattern with named fields; the first that
    matches and gives a real calendar date wins, so ``31/02/2024`` is NULL and
    day-first text is never read month-first. No time zone is involved.
    """
    t = trim_space(c)
    parsed = []
    for pattern, fields in formats or DATE_FORMATS:
        part = {}
        for i, name in enumerate(fields, start=1):
            part[name] = F.regexp_extract(t, pattern, i).cast("int")
        ts = F.try_make_timestamp_ntz(
            part["y"], part["m"], part["d"],
            part.get("H", F.lit(0)), part.get("M", F.lit(0)), part.get("S", F.lit(0)).cast("decimal(16,6)"),
        )
        # Spark reads second 60 as the next minute; a date text that says 60 is not valid.
        valid = t.rlike(pattern) & (part["S"] < 60 if "S" in part else F.lit(True))
        parsed.append(F.when(valid, ts))
    return F.coalesce(*parsed)
