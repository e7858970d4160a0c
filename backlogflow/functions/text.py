"""Text expressions: short exception labels and extract file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Charts show at most this many characters of an exception before "...".
LABEL_LENGTH = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_label(col, max_len: int = LABEL_LENGTH) -> Column:
    """Exception text cut to ``max_len`` code points followed by '...'.

    Texts of at most ``max_len`` code points are unchanged.  Spark's
    ``length`` and ``substring`` count code points, so accented letters and
    emoji count one each.
    """
    c = _col(col)
    return F.when(
        F.length(c) > max_len, F.concat(F.substring(c, 1, max_len), F.lit("..."))
    ).otherwise(c)


def queue_of(extract_file) -> Column:
    """Queue of an extract: the part of ``<queue>/backlog_<yyyymmdd>.xlsx`` before '/'."""
    return F.substring_index(_col(extract_file), "/", 1)


def file_day_of(extract_file) -> Column:
    """Day named in an extract file name: the yyyyMMdd after 'backlog_'."""
    digits = F.regexp_extract(_col(extract_file), r"backlog_(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def ticket_key(col, data_type: T.DataType) -> Column:
    """A ticket reference of any type as text, compared exactly afterwards.

    Text passes through unchanged (no trimming, case kept).  Whole numbers
    read as floating point print without a decimal part (``123``, not
    ``123.0`` or ``1.23E2``); integers print as they are.  NULL stays NULL.
    """
    c = _col(col)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(2.0 ** 53))
        return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")
