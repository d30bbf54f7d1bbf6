"""Text expressions: typed quantities, trimming and name comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name comparison used by catalog sorts and name clashes: ignores case,
# accents and trailing blanks.
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"

_EDGE_SPACE = r"^\s+|\s+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Quantity typed as text: blanks trimmed, a string of digits is its value,
    anything else (empty, null, letters, 'n/a', out of range) is 0."""
    t = F.trim(col(c))
    return F.when(t.rlike("^[0-9]+$"), F.coalesce(t.try_cast("bigint"), F.lit(0))).otherwise(
        F.lit(0)
    ).cast("bigint")


def leading_digits(c: Column | str) -> Column:
    """Lenient quantity as a browser reads it: leading digits ('12abc' is 12),
    0 when there are none."""
    digits = F.regexp_extract(F.trim(col(c)), r"^([0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0))


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def clean_name(c: Column | str) -> Column:
    """Catalog name form: trimmed, then upper-cased by Unicode rules."""
    return F.upper(trim_ws(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, null when empty."""
    return F.nullif(trim_ws(c), F.lit(""))


def name_key(c: Column | str) -> Column:
    """Sort and match key ignoring case, accents and trailing blanks."""
    return F.collate(col(c), NAME_COLLATION)


def room_rank(c: Column | str, order: tuple[str, ...] = ("Frío", "Caliente")) -> Column:
    """Position of a room in its declared order (unknown rooms last)."""
    pos = F.array_position(F.array(*[F.lit(r) for r in order]), col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))
