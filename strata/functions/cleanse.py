"""Column expressions that cleanse raw extract values.

Each function takes and returns a ``Column`` so it runs inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decoded labels, spelt exactly as the warehouse publishes them.
NOT_AVAILABLE = "N/A"

# Marital status and gender codes share one map in the CRM cleansing rules.
CRM_CODE_LABELS = {"F": "FEMALE", "M": "Male"}

# Product line codes.
PRODUCT_LINE_LABELS = {"M": "mountain", "R": "Road", "S": "Sales", "T": "Touring"}

# ERP gender spellings (compared after trimming and upper-casing).
ERP_GENDER_SPELLINGS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}

# ERP country codes expanded to names (compared after trimming, ignoring case).
COUNTRY_CODE_NAMES = {"Germany": ("DE",), "United States": ("US", "USA")}
COUNTRY_MISSING = "n/a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Join key that ignores letter case and trailing spaces (leading spaces count)."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing space characters; tabs and carriage returns stay."""
    return F.trim(_col(c))


def code_of(c: str | Column) -> Column:
    """The comparable form of a code: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def decode(c: str | Column, labels: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a code to its label; NULL, blank and unknown codes get the default."""
    code = code_of(c)
    expr = None
    for key, label in labels.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(default)


def map_synonyms(c: str | Column, spellings: Mapping[str, Iterable[str]], default: str = NOT_AVAILABLE) -> Column:
    """Map several spellings of a value (any case, padded) to one label."""
    code = code_of(c)
    expr = None
    for label, words in spellings.items():
        upper_words = [w.upper() for w in words]
        expr = F.when(code.isin(upper_words), label) if expr is None else expr.when(code.isin(upper_words), label)
    return expr.otherwise(default)


def standardize(c: str | Column, spellings: Mapping[str, Iterable[str]], missing: str) -> Column:
    """Expand known codes, label blanks and NULLs, and pass other values through trimmed."""
    raw = _col(c)
    trimmed = F.trim(raw)
    expr = None
    for label, words in spellings.items():
        upper_words = [w.upper() for w in words]
        cond = F.upper(trimmed).isin(upper_words)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(raw.isNull() | (trimmed == ""), missing).otherwise(trimmed)


def update_where(c: str | Column, value: str, predicate: Column) -> Column:
    """Conditional replacement written as a projection instead of an UPDATE pass."""
    return F.when(predicate, F.lit(value)).otherwise(_col(c))


def category_id(product_key: str | Column) -> Column:
    """Characters 1-5 of a composite product key with '-' turned into '_'."""
    return F.translate(F.substring(_col(product_key), 1, 5), "-", "_")


def product_number(product_key: str | Column) -> Column:
    """Characters 7 onward of a composite product key; empty when shorter."""
    return F.substr(_col(product_key), F.lit(7))


def fill_default(c: str | Column, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def to_calendar_date(c: str | Column) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def parse_int_date(c: str | Column) -> Column:
    """A yyyyMMdd integer as a DATE.

    NULL, 0, a value whose decimal text is not 8 characters long, or an
    impossible calendar date all give NULL instead of failing the load. The
    parts are taken arithmetically (no string formatting or parsing), and the
    date is built only once year, month and day are known to be valid.
    """
    d = _col(c)
    year, month, day = (d / 10000).cast("int"), (d / 100).cast("int") % 100, d % 100
    plausible = (d >= 10000101) & (d <= 99991231) & (month >= 1) & (month <= 12) & (day >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_days, F.make_date(year, month, day)))


def repair_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Replace a missing, non-positive or inconsistent amount by quantity x |price|.

    A comparison with NULL is not a difference, so a positive amount survives
    when quantity or price is unknown.
    """
    amount, quantity, price = _col(amount), _col(quantity), _col(price)
    derived = quantity * F.abs(price)
    bad = amount.isNull() | (amount <= 0) | (amount != derived)
    return F.when(bad, derived).otherwise(amount)


def derive_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Replace a missing or non-positive price by raw amount / quantity, truncated toward zero.

    Reads the raw amount, not the repaired one; quantity 0 or NULL gives NULL.
    """
    amount, quantity, price = _col(amount), _col(quantity), _col(price)
    quotient = F.try_divide(amount, F.nullif(quantity, F.lit(0)))
    truncated = F.when(quotient >= 0, F.floor(quotient)).otherwise(F.ceil(quotient))
    return F.when(price.isNull() | (price <= 0), truncated.cast("int")).otherwise(price)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading prefix in any letter case, without trimming first."""
    col = _col(c)
    return F.when(col.ilike(prefix + "%"), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def null_after(c: str | Column, limit: Column) -> Column:
    """NULL for dates after the limit; the limit itself and any earlier date are kept."""
    col = _col(c)
    return F.when(col <= limit, col)


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def prefer_source(primary: str | Column, fallback: str | Column, unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is unknown, else the fallback, else the unknown label."""
    primary = _col(primary)
    return F.when(primary != unknown, primary).otherwise(F.coalesce(_col(fallback), F.lit(unknown)))


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Whole years completed from start to end (birthday not reached yet: one fewer)."""
    start, end = _col(start), _col(end)
    not_reached = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return F.year(end) - F.year(start) - F.when(not_reached, 1).otherwise(0)
