"""Column expressions: null reading, device identity, event-time parsing, day arithmetic."""

from cohortis.functions.columns import (
    INSTALL,
    NULL_TEXT,
    SECONDS_PER_DAY,
    device_id,
    device_id_source,
    epoch_seconds,
    floor_div,
    in_calendar_range,
    is_install,
    null_text,
    tsv_line,
    utc_date_text,
)

__all__ = [
    "INSTALL",
    "NULL_TEXT",
    "SECONDS_PER_DAY",
    "device_id",
    "device_id_source",
    "epoch_seconds",
    "floor_div",
    "in_calendar_range",
    "is_install",
    "null_text",
    "tsv_line",
    "utc_date_text",
]
