"""String expressions: HTML escaping, line-protocol escaping, time rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def html_escape(text: Column) -> Column:
    """Escape &, <, >, double and single quote (ampersand first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#x27;"))


def escape_tag(text: Column) -> Column:
    """Line-protocol tag escaping: backslash before comma, space and '='."""
    return F.regexp_replace(text, r"([, =])", r"\\$1")


def utc_wall_time(seconds: Column) -> Column:
    """Epoch seconds as a zone-less timestamp holding the UTC wall time.

    Rendering it never depends on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def format_utc(seconds: Column, pattern: str) -> Column:
    """Render epoch seconds in UTC with a datetime pattern."""
    return F.date_format(utc_wall_time(seconds), pattern)


def utc_day(seconds: Column) -> Column:
    return format_utc(seconds, "yyyy-MM-dd")
