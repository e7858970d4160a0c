"""Date expressions: reading the workbook Date cell, and date headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted shapes of the Date cell: ISO day, optionally followed by a time of
# day after a space or a 'T'; or day/month/year.
_ISO = r"^\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DMY = r"^\d{2}/\d{2}/\d{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_cell(cell) -> Column:
    """Calendar date of a Date cell, or NULL.

    ``yyyy-MM-dd``, alone or followed by `` hh:mm:ss`` / ``Thh:mm:ss`` (the
    time is dropped), and ``dd/MM/yyyy`` are read; any other text, an
    impossible date such as 31/02/2026 or month 13, and NULL give NULL.  The
    shape is checked with one anchored regular expression per form, the parts
    are then taken at fixed positions, and ``try_cast`` checks the calendar,
    so nothing throws under ANSI mode.
    """
    c = _col(cell)
    iso = F.when(c.rlike(_ISO), F.substring(c, 1, 10))
    dmy = F.when(
        c.rlike(_DMY),
        F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2)),
    )
    return F.coalesce(iso, dmy).try_cast("date")


def had_time(cell) -> Column:
    """True when the cell has the ISO shape with a time of day other than midnight."""
    c = _col(cell)
    return F.coalesce(
        c.rlike(_ISO) & (F.length(c) > 10) & (F.substring(c, 12, 8) != "00:00:00"),
        F.lit(False),
    )


def date_label(col, style: str = "short") -> Column:
    """Header text of a date: ``dd-MM`` ("short") or ``yyyy-MM-dd`` ("iso")."""
    if style not in ("short", "iso"):
        raise ValueError(f"unknown date label style {style!r}")
    return F.date_format(_col(col), "dd-MM" if style == "short" else "yyyy-MM-dd")


def to_snapshot_date(col, data_type: T.DataType, formats=()) -> Column:
    """A source column of any date-like type as a calendar date (time of day removed).

    Dates pass through, timestamps lose their time, text is read like the
    Date cell (:func:`parse_date_cell`) and then, if that fails, with each of
    ``formats`` (Spark datetime patterns) in turn.  Unreadable values give NULL.
    """
    c = _col(col)
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if isinstance(data_type, T.StringType):
        tries = [parse_date_cell(c)] + [F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in formats]
        return F.coalesce(*tries)
    raise TypeError(f"cannot read dates from a {data_type.simpleString()} column")
