"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortis.schema import DEVICE_ID_COLUMNS

# Text that stands for a missing value in results and result files.
NULL_TEXT = "NULL"

# The one annotation that marks an install; compared exactly.
INSTALL = "install"

SECONDS_PER_DAY = 86400

# Largest epoch second whose UTC date still lies in year 9999.
LAST_SECOND_OF_9999 = 253402300799

# A time value is a base-10 integer with an optional sign, up to the very end of the text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def null_text(name: str) -> Column:
    """The column with null read as the text NULL; the empty string stays."""
    return F.coalesce(F.col(name), F.lit(NULL_TEXT))


def device_id() -> Column:
    """First non-null device id by precedence, else the text NULL.

    An empty string is an id: it is not null, so it wins over later columns.
    """
    return F.coalesce(*[F.col(c) for c in DEVICE_ID_COLUMNS], F.lit(NULL_TEXT))


def device_id_source() -> Column:
    """Name of the id column that :func:`device_id` takes its value from."""
    expr = F.lit(NULL_TEXT)
    for name in reversed(DEVICE_ID_COLUMNS):
        expr = F.when(F.col(name).isNotNull(), F.lit(name)).otherwise(expr)
    return expr


def epoch_seconds(name: str = "timestamp", strict: bool = False) -> Column:
    """Event time as 64-bit epoch seconds.

    The value is read after removing surrounding spaces, as a base-10 integer
    with an optional sign that fits 64 bits; anything else (null, empty,
    fractions, exponents, ISO text, non-ASCII digits) gives null.  With
    ``strict`` a null or invalid value fails the job instead.
    """
    text = F.trim(F.col(name))
    parsed = F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))
    if not strict:
        return parsed
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable event time: "), null_text(name))),
    ).otherwise(parsed)


def is_install(name: str = "event_annotation") -> Column:
    """True for installs (annotation exactly ``install``), false otherwise, never null."""
    return F.col(name).eqNullSafe(F.lit(INSTALL))


def in_calendar_range(t: Column) -> Column:
    """True when epoch second ``t`` falls on a UTC date in years 1970 to 9999."""
    return t.between(0, LAST_SECOND_OF_9999)


def utc_date_text(t: Column) -> Column:
    """UTC date of epoch second ``t`` as YYYY-MM-DD.

    Computed from whole days since the epoch, so the session time zone plays no
    part.  Only meaningful for :func:`in_calendar_range` values.
    """
    return F.date_from_unix_date(floor_div(t, SECONDS_PER_DAY).cast("int")).cast("string")


def floor_div(t: Column, n: int) -> Column:
    """Floor division of a long by a positive constant, exact and without overflow."""
    truncated = F.call_function("div", t, F.lit(n))
    return truncated - F.when((t < 0) & (F.pmod(t, F.lit(n)) != 0), 1).otherwise(0)


def tsv_line(names: list[str]) -> Column:
    """One headerless tab-separated line; null fields are written as NULL.

    A value holding a tab, line feed or carriage return would shift or split
    the line when read back, so such a value fails the job.
    """
    fields = []
    for name in names:
        text = F.col(name).cast("string")
        fields.append(
            F.when(
                text.rlike("[\\t\\n\\r]"),
                F.raise_error(F.concat(F.lit(f"tab or line break in field {name}: "), text)),
            ).otherwise(F.coalesce(text, F.lit(NULL_TEXT)))
        )
    return F.concat_ws("\t", *fields)
