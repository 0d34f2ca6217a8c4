"""Strict ISO-8601 parsing of delivered text times into UTC instants.

Accepted text: ``YYYY-MM-DD``, ``T`` or one space, ``hh:mm[:ss[.fraction]]``,
then ``Z`` or ``+hh:mm``/``-hh:mm``; or the basic form ``YYYYMMDDThhmmss``
with ``Z`` or ``+hhmm``/``-hhmm``. Offsets convert to UTC; fractions keep
microseconds. Text without a zone, impossible dates (30 February), other
layouts and empty or blank strings are invalid.

Spark's lenient parsers accept zone-less and partial text, so each value is
first matched against the accepted shapes and only then parsed with
``try_to_timestamp`` and a fixed layout. The usual form, with seconds and a
zone, needs no layout: a cast reads it alike and many times faster.
Everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USUAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})\z"
EXTENDED = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})$"
BASIC = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z|[+-]\d{4})$"
# The same shapes without a zone: readable times that only lack the offset.
EXTENDED_NO_ZONE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?$"
BASIC_NO_ZONE = r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})?)?$"
# Parse layouts once the text has passed the shape check: the extended form
# (after a space separator becomes 'T', 'Z' becomes +00:00 and fractions are
# cut to microseconds) and the basic form.
EXTENDED_LAYOUT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"
BASIC_LAYOUT = "yyyyMMdd'T'HHmmssXX"
EXTENDED_LOCAL_LAYOUT = "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSS]]]"
BASIC_LOCAL_LAYOUT = "yyyyMMdd['T'HHmm[ss]]"


def _extended_text(text: Column) -> Column:
    t = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    t = F.regexp_replace(t, r"Z$", "+00:00")
    return F.regexp_replace(t, r"(\.\d{6})\d+", "$1")


def parse_iso_instant(text: Column) -> Column:
    """The UTC instant of an accepted ISO-8601 text, else null.

    A strict shape check guards each layout, so Spark's parser only sees
    text of the accepted forms; it still rejects impossible dates.
    """
    extended = F.try_to_timestamp(_extended_text(text), F.lit(EXTENDED_LAYOUT))
    basic = F.try_to_timestamp(text, F.lit(BASIC_LAYOUT))
    return (F.when(text.rlike(USUAL), text.try_cast("timestamp"))
            .when(text.rlike(EXTENDED), extended)
            .when(text.rlike(BASIC), basic))


def _zone_less_readable(text: Column) -> Column:
    extended = F.try_to_timestamp(_extended_text(text), F.lit(EXTENDED_LOCAL_LAYOUT))
    basic = F.try_to_timestamp(text, F.lit(BASIC_LOCAL_LAYOUT))
    return F.coalesce(
        F.when(text.rlike(EXTENDED_NO_ZONE), extended.isNotNull()),
        F.when(text.rlike(BASIC_NO_ZONE), basic.isNotNull()),
        F.lit(False))


def timestamp_problem(text: Column, parsed: Column, name: str, required: bool) -> Column:
    """Why a text time is unusable, or null when it is fine.

    Null text is a problem only for required columns ("<name> is required");
    readable text without a zone "must include a timezone"; anything else
    that does not parse "must be an ISO-8601 timestamp".
    """
    missing = F.lit(f"{name} is required") if required else F.lit(None).cast("string")
    return (F.when(text.isNull(), missing)
            .when(parsed.isNotNull(), F.lit(None).cast("string"))
            .when(_zone_less_readable(text), F.lit(f"{name} must include a timezone"))
            .otherwise(F.lit(f"{name} must be an ISO-8601 timestamp")))


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``: the fraction only when microseconds are non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z")))
