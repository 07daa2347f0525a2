"""ISO-8601 time parsing with explicit zone rules, and the anonymous upload name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS', optional fraction of up to 6 digits, optional 'Z' or +-HH:MM.
ISO_LOCAL = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
ISO_ZONE = r"(Z|[+-]\d{2}:\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_zone(text) -> Column:
    """True for ISO text that carries 'Z' or an offset."""
    return F.coalesce(_col(text).rlike(f"^{ISO_LOCAL}{ISO_ZONE}\\z"), F.lit(False))


def parse_iso_zoned(text) -> Column:
    """The UTC instant of zoned ISO text; NULL for zone-less, malformed or impossible times."""
    t = _col(text)
    return F.when(has_zone(t), t.try_cast("timestamp"))


def parse_iso_utc_default(text) -> Column:
    """The instant of ISO text where zone-less text is read as UTC (session zone must be UTC)."""
    t = _col(text)
    ok = F.coalesce(t.rlike(f"^{ISO_LOCAL}{ISO_ZONE}?\\z"), F.lit(False))
    return F.when(ok, t.try_cast("timestamp"))


def anonymous_filename(ts) -> Column:
    """The UTC time as YYYY_MM_DD__HH_MM_SS; replaces the user's file name in logs."""
    return F.date_format(_col(ts), "yyyy_MM_dd__HH_mm_ss")


def iso_utc_text(ts) -> Column:
    """ISO text with microseconds and an explicit +00:00 offset."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
