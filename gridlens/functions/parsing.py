"""Text-to-value parsing for landed payloads, as built-in column expressions.

Everything stays inside Catalyst (regex + ``try_to_timestamp`` + ``try_cast``)
so parsing is code-generated and never leaves the JVM.  Each parser returns
NULL for text it does not accept, which the callers turn into quarantine rows
or dropped items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All white space that is removed around values and names.
WHITE_SPACE = " \t\n\r\x0b\x0c"

# Patterns end in \z, as $ would also match before a final line break.
# Accepted interval-time texts: ISO date and time with 'T' or a space, then an
# optional 'Z' or +HH:MM/-HH:MM offset; or the compact 'YYYYMMDDTHH:MM-0000'.
ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z"
COMPACT_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2}:[0-9]{2})-0000\z"
# A finite decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Demand periods: 'YYYY-MM-DDTHH' in UTC, or with an hour offset such as '-07'.
DEMAND_PERIOD = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2})([+-][0-9]{2})?\z"
# Weather dates: ISO date and time without offset, meaning UTC.
NAIVE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})\z"

_CANONICAL = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _to_instant(canonical: Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss+hh:mm'; invalid calendar values give NULL."""
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL))


def parse_load_time(text: Column) -> Column:
    """Interval-start text of a load line as a UTC instant, or NULL.

    One regex gate per form, then fixed-position substrings build the
    canonical text; the calendar check is left to the strict parser.
    """
    offset = F.substring(text, 20, 6)
    iso = F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8),
        F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset),
    )
    compact = F.concat(
        F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"),
        F.substring(text, 7, 2), F.lit("T"), F.substring(text, 10, 5), F.lit(":00+00:00"),
    )
    canonical = (F.when(text.rlike(ISO_TIME), iso)
                 .when(text.rlike(COMPACT_TIME), compact))
    return _to_instant(canonical)


def load_number(text: Column) -> Column:
    """A finite decimal number after trimming white space, else NULL.

    'NaN', 'Infinity', thousands separators and any other text are rejected.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = trimmed.try_cast("double")
    finite = F.abs(value) <= F.lit(1.7976931348623157e308)
    return F.when(trimmed.rlike(DECIMAL_NUMBER) & finite, value)


def parse_demand_period(text: Column) -> Column:
    """Demand period 'YYYY-MM-DDTHH' (UTC) or 'YYYY-MM-DDTHH-07' (hour offset)."""
    offset = F.regexp_extract(text, DEMAND_PERIOD, 3)
    canonical = F.concat(
        F.regexp_extract(text, DEMAND_PERIOD, 1), F.lit("T"),
        F.regexp_extract(text, DEMAND_PERIOD, 2), F.lit(":00:00"),
        F.when(offset == "", F.lit("+00")).otherwise(offset), F.lit(":00"),
    )
    return _to_instant(F.when(text.rlike(DEMAND_PERIOD), canonical))


def parse_naive_utc(text: Column) -> Column:
    """ISO date and time without offset, read as UTC to the second."""
    canonical = F.concat(
        F.regexp_extract(text, NAIVE_TIME, 1), F.lit("T"),
        F.regexp_extract(text, NAIVE_TIME, 2), F.lit("+00:00"),
    )
    return _to_instant(F.when(text.rlike(NAIVE_TIME), canonical))


def keep_rows(df, predicate: Column, columns: list[Column]):
    """Rows of ``df`` where ``predicate`` holds, projected to ``columns``, parsing each value once.

    A plain ``where`` on a parsed value is pushed below the projection (and
    below any repartition), so the parser would run twice, once before the
    rows are spread.  Routing the rows through a generator keeps one
    evaluation, after the spread.
    """
    row = F.struct(*columns)
    return df.select(F.inline(F.filter(F.array(row), lambda _: predicate)))
