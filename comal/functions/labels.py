"""Display expressions: production status, board labels and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comal.functions.text import col

# Status labels shown on the kitchen board.
STATUS_DONE = "listo"
STATUS_IN_PROGRESS = "en-preparacion"
STATUS_PENDING = "pendiente"
# Package label for products without one.
NO_PACKAGE = "Sin envase"
NO_LINES = "—"


def production_status(start_time: Column | str, end_time: Column | str) -> Column:
    """Done once finished, in progress once started, else pending."""
    return (
        F.when(col(end_time).isNotNull(), F.lit(STATUS_DONE))
        .when(col(start_time).isNotNull(), F.lit(STATUS_IN_PROGRESS))
        .otherwise(F.lit(STATUS_PENDING))
    )


def lines_label(lines: Column | str) -> Column:
    """'name: qty' entries joined by ' | ' (array order), or a dash if none."""
    parts = F.transform(
        col(lines), lambda e: F.concat(e["destination"], F.lit(": "), e["quantity"].cast("string"))
    )
    return F.when(F.size(col(lines)) > 0, F.array_join(parts, " | ")).otherwise(F.lit(NO_LINES))


def progress_label(produced: Column | str, planned: Column | str) -> Column:
    return F.concat(col(produced).cast("string"), F.lit(" / "), col(planned).cast("string"))


def package_label(package: Column | str) -> Column:
    return F.coalesce(F.nullif(col(package), F.lit("")), F.lit(NO_PACKAGE))


def whole_percent(part: Column | str, whole: Column | str) -> Column:
    """floor(part / whole * 100 + 0.5) as int (halves up); 0 when whole is 0."""
    ratio = F.try_divide((col(part) * 200 + col(whole)).cast("double"), (col(whole) * 2).cast("double"))
    return F.when(col(whole) == 0, F.lit(0)).otherwise(F.floor(ratio)).cast("int")


def group_thousands(value: Column | str) -> Column:
    """Integer text with ',' between groups of three digits."""
    return F.format_number(col(value).cast("decimal(38,0)"), 0)


def money_label(value: Column | str) -> Column:
    """'$' and the amount rounded to whole units (halves to even), grouped by
    thousands with ','; the sign follows the '$' ('$-5')."""
    return F.concat(F.lit("$"), F.format_number(F.bround(col(value).cast("decimal(38,6)"), 0), 0))
