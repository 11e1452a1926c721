"""Column -> Column helpers built only from Spark's built-in functions."""
from tidewater.functions.temporal import (
    from_epoch_micros,
    from_epoch_millis,
    month_key,
    parse_iso_timestamp,
    parse_local_text,
    service_months,
    utc_date,
)

__all__ = [
    "from_epoch_micros",
    "from_epoch_millis",
    "month_key",
    "parse_iso_timestamp",
    "parse_local_text",
    "service_months",
    "utc_date",
]
