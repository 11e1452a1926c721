"""Parsing and arithmetic on times, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-6 digit fraction, optional Z or +-HH:MM.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO text with 'T' or space, optional fraction and offset, to a UTC instant.

    Text without an offset is read as UTC. Anything else, including empty text,
    'n/a' or dd.mm.yyyy forms, gives NULL instead of an error.
    """
    c = _col(c)
    normalized = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 100))
    with_zone = F.when(normalized.rlike(_OFFSET_SUFFIX), normalized).otherwise(F.concat(normalized, F.lit("Z")))
    parsed = F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), parsed)


def parse_local_text(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Zone-less text in ``pattern`` read as UTC; unreadable text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(pattern + "XXX"))


def from_epoch_millis(c: Column | str, whole_seconds: bool = False) -> Column:
    """Epoch milliseconds to an instant, optionally cut to whole seconds; NULL outside the years 1 to 9999."""
    millis = _col(c)
    ts = F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))
    return F.date_trunc("second", ts) if whole_seconds else ts


def from_epoch_micros(c: Column | str, whole_seconds: bool = False) -> Column:
    """Epoch microseconds to an instant, optionally cut to whole seconds."""
    ts = F.timestamp_micros(_col(c))
    return F.date_trunc("second", ts) if whole_seconds else ts


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_key(ts: Column | str) -> Column:
    """yyyyMM bucket of the UTC date of an instant, as an int."""
    d = utc_date(ts)
    return F.year(d) * 100 + F.month(d)


def service_months(c: Column | str) -> Column:
    """'N year' or 'N years' (trimmed, any case) to 12 * N months; other text gives NULL."""
    text = F.lower(F.trim(_col(c)))
    n = F.try_to_number(F.regexp_extract(text, r"^([0-9]+) years?$", 1), F.lit("9999999999"))
    months = F.try_multiply(n.cast("bigint"), F.lit(12))
    return F.when(text.rlike(r"^[0-9]+ years?$"), F.when(months <= 2147483647, months.cast("int")))


def shift(ts: Column | str, months: Column | int = 0, micros: Column | int = 0) -> Column:
    """Move an instant by calendar months (end-of-month aware) and by exact microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    months = F.lit(months) if isinstance(months, int) else months
    micros = F.lit(micros) if isinstance(micros, int) else micros
    moved = ts + F.make_ym_interval(F.lit(0), months.cast("int"))
    return F.timestamp_micros(F.unix_micros(moved) + micros.cast("bigint"))
