"""Per-value cleaning rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segwise.config import DEFAULT_RULES

# Characters removed from a sheet label anywhere they stand.
LABEL_STRIP_CHARS = "<>\"'"

# Unicode white space, as Python's str.strip() understands it.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Amount text: optional minus, digits, optional point with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+([.][0-9]{1,2})?\z"

# Accepted order-time layouts; anything else parses to null.
#   yyyy-MM-dd HH:mm:ss          (two-digit fields)
#   yyyy/M/d H:mm:ss             (one- or two-digit month, day and hour)
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SLASH_TIME_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# Spreadsheet display of a time, which loading leaves null: yyyy/M/d 上午|下午 h:mm:ss (a.m. or p.m.).
SHEET_TIME_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} (上午|下午) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(text: Column | str) -> Column:
    """Text with leading and trailing Unicode white space removed."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def clean_source_label(label: Column | str) -> Column:
    """Sheet label as typed -> source label.

    Outer white space is removed first, then every ``<``, ``>``, ``"`` and
    ``'`` wherever it stands. Inner spaces, dots and case stay; null gives "".
    """
    return F.coalesce(F.translate(strip_white_space(label), LABEL_STRIP_CHARS, ""), F.lit(""))


def parse_amount(text: Column | str, amount_type: str = DEFAULT_RULES.amount_type) -> Column:
    """Amount text -> exact decimal, null for anything but a plain number.

    Thousands separators, currency signs, words and blanks give null, as
    does a value too large for the amount type.
    """
    t = _col(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(amount_type))


def parse_order_time(text: Column | str) -> Column:
    """Order-time text -> TIMESTAMP_NTZ, null when the layout or the date is invalid.

    A strict pattern admits only the two accepted layouts; the text (with
    slashes turned into dashes) is then cast to TIMESTAMP_NTZ, which does not
    depend on the session time zone and gives null for a day or time that
    does not exist (Feb 30, hour 24, second 60).
    """
    t = _col(text)
    return (
        F.when(t.rlike(ISO_TIME_PATTERN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(SLASH_TIME_PATTERN), F.translate(t, "/", "-").try_cast("timestamp_ntz"))
    )


def is_sheet_style_time(text: Column | str) -> Column:
    """True for a time in the spreadsheet's a.m./p.m. layout on a date that exists; null gives False."""
    t = _col(text)
    date = F.translate(F.substring_index(t, " ", 1), "/", "-").try_cast("date")
    return F.coalesce(t.rlike(SHEET_TIME_PATTERN) & date.isNotNull(), F.lit(False))


def normalize_email(email: Column | str) -> Column:
    """Customer key: the email lower-cased and otherwise untouched (not trimmed)."""
    return F.lower(_col(email))


def is_placeholder_name(name: Column | str, token: str = DEFAULT_RULES.placeholder_token) -> Column:
    """True when the name contains the placeholder token; null names give False."""
    return F.coalesce(_col(name).contains(token), F.lit(False))


def normalize_phone(phone: Column | str, min_digits: int = 9) -> Column:
    """Phone -> digits only, a leading country code 886 turned into 0.

    Values with fewer than ``min_digits`` digits give null.
    """
    digits = F.regexp_replace(_col(phone), "[^0-9]", "")
    local = F.regexp_replace(digits, "^886", "0")
    return F.when(F.length(local) >= min_digits, local)


def order_key(order_time: str = "order_time", source: str = "source", source_row: str = "source_row") -> Column:
    """Sort key of a customer's orders: time ascending with undated orders last,
    then source, then row number. Comparing structs compares field by field."""
    return F.struct(
        F.col(order_time).isNull().alias("undated"),
        F.col(order_time).alias("t"),
        F.col(source).alias("s"),
        F.col(source_row).alias("r"),
    )
