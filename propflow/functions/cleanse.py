"""Column-level cleansing rules.

Every function takes and returns ``Column`` expressions built from
``pyspark.sql.functions`` only, so they run inside whole-stage code
generation.  Strict conversions fail the load through ``raise_error``
inside the converted value itself: the guard fires exactly for the rows
whose value is written, and never for rows filtered out earlier.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
YMD_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Category corrections, matched on the trimmed, upper-cased value.
PROPERTY_TYPE_FIXES = {"APARTMNT": "Apartment", "AVAILBLE": "Apartment", "VLLA": "Villa"}
STATUS_FIXES = {"SOLD": "Sold", "AVAILBLE": "Available"}
PAYMENT_METHOD_FIXES = {"BANK TRANSFER": "Bank Transfer", "INSTALMENT": "Installment"}

# Flag spellings read as true (after trimming and upper-casing).
TRUE_FLAGS = ["Y", "YES", "1", "TRUE"]

# Country code to country name and to sales region; exact match.
COUNTRY_NAMES = {
    "US": "United States",
    "UK": "United Kingdom",
    "UAE": "UAE",
    "SA": "Saudi Arabia",
    "EG": "Egypt",
}
COUNTRY_REGIONS = {
    "US": "North America",
    "UK": "Europe",
    "UAE": "Middle East",
    "SA": "Middle East",
    "EG": "Middle East",
}

# Canonical category values, for reporting what cleaning leaves unmapped.
CANONICAL_VALUES = {
    "property_type": ["Apartment", "Villa", "Townhouse", "Studio", "Penthouse", "Duplex"],
    "status": ["Available", "Under Offer", "Sold", "Rented"],
    "transaction_type": ["Sale", "Rent"],
    "payment_method": ["Bank Transfer", "Cash", "Installment", "Mortgage"],
}

UNKNOWN_DATE = "1900-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace known spellings (matched on upper(trim(c))); others are trimmed."""
    c = _col(c)
    key = F.upper(F.trim(c))
    out = None
    for raw, fixed in mapping.items():
        out = (F.when(key == raw, F.lit(fixed)) if out is None
               else out.when(key == raw, F.lit(fixed)))
    return out.otherwise(F.trim(c))


def clean_property_type(c: Column | str) -> Column:
    return map_values(c, PROPERTY_TYPE_FIXES)


def clean_status(c: Column | str) -> Column:
    return map_values(c, STATUS_FIXES)


def clean_payment_method(c: Column | str) -> Column:
    return map_values(c, PAYMENT_METHOD_FIXES)


def parse_flag(c: Column | str) -> Column:
    """True for the spellings in TRUE_FLAGS, false otherwise (NULL included)."""
    return F.coalesce(F.upper(F.trim(_col(c))).isin(TRUE_FLAGS), F.lit(False))


def blank_sentinel(c: Column | str, sentinel: str = "N/A") -> Column:
    """NULL or a trimmed sentinel becomes ''; other values are kept as they are."""
    c = _col(c)
    return F.when(c.isNull() | (F.trim(c) == sentinel), F.lit("")).otherwise(c)


def fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def strict_whole_number(c: Column | str, what: str, dtype: str = "bigint") -> Column:
    """Trimmed whole number; NULL or blank gives NULL; anything else fails the load."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(is_blank(c), F.lit(None).cast(dtype))
        .when(t.rlike(WHOLE_NUMBER),
              F.coalesce(t.try_cast(dtype), fail(f"{what}: number out of range")))
        .otherwise(fail(f"{what}: not a whole number"))
    )


def strict_decimal_number(c: Column | str, what: str) -> Column:
    """Trimmed decimal number as double; NULL or blank gives NULL; else fails."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(is_blank(c), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_NUMBER), t.cast("double"))
        .otherwise(fail(f"{what}: not a number"))
    )


def whole_number_or_null(c: Column | str, dtype: str = "bigint") -> Column:
    """Trimmed whole number, NULL for anything else (used as a join key)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def lenient_number(c: Column | str) -> Column:
    """Optional '-', digits, optional '.digits' (after trimming) as double, else NULL.

    NaN, Infinity, percent signs, words and blanks all give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))


def parse_date_lenient(c: Column | str) -> Column:
    """Trim, cut at the first space, read '/' as '-', then parse year-month-day.

    Month and day may have one or two digits.  Impossible dates, other
    orders and garbage give NULL.
    """
    s = F.translate(F.substring_index(F.trim(_col(c)), " ", 1), "/", "-")
    return F.when(s.rlike(YMD_LOOSE), F.try_to_date(s, "yyyy-M-d"))


def parse_date_positional(c: Column | str, what: str) -> Column:
    """Year, month and day from characters 1-4, 6-7 and 9-10.

    Any separator works and a suffix is ignored.  NULL gives 1900-01-01;
    parts that do not form a date fail the load.
    """
    c = _col(c)
    s = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2))
    parsed = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    return (
        F.when(c.isNull(), F.to_date(F.lit(UNKNOWN_DATE)))
        .otherwise(F.coalesce(parsed, fail(f"{what}: unreadable date")))
    )


def parse_iso_date(c: Column | str) -> Column:
    """A yyyy-MM-dd date, NULL when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def exact_lookup(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    c = _col(c)
    out = None
    for raw, value in mapping.items():
        out = (F.when(c == raw, F.lit(value)) if out is None
               else out.when(c == raw, F.lit(value)))
    return out.otherwise(F.lit(default))


def country_name(code: Column | str) -> Column:
    return exact_lookup(code, COUNTRY_NAMES, "Unknown")


def region(code: Column | str) -> Column:
    return exact_lookup(code, COUNTRY_REGIONS, "Unknown")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_on_market(listed: Column | str, sold: Column | str) -> Column:
    """Days from listing to deal; negative when the deal came first."""
    return F.datediff(_col(sold), _col(listed)).cast("int")


def ratio_to_cents(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half up to two decimals, computed in decimal.

    0 when the denominator is 0 or NULL.  Decimal arithmetic makes the
    rounding exact: 1.005 rounds to 1.01.
    """
    num, den = _col(num), _col(den)
    # decimal(30,12) / decimal(24,6) keeps 14 decimals before the final rounding.
    q = F.round(num.cast("decimal(30,12)") / den.cast("decimal(24,6)"), 2).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(q)


def price_per_sqm(price: Column | str, size: Column | str) -> Column:
    return ratio_to_cents(price, size)


def clean_code(c: Column | str) -> Column:
    """Trimmed code, case kept (country codes keep their full width)."""
    return F.trim(_col(c))


def upper_code(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))
