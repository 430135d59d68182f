"""Scalar column expressions.

Every function returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Text forms accepted by the numeric readers: a decimal number written with a
# point, or a whole number. A comma, "DI", "NaN" or "Infinity" do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_hex(c: ColumnLike) -> Column:
    """Unsalted SHA-256 of the UTF-8 value exactly as given; NULL stays NULL."""
    return F.sha2(col(c).cast("string"), 256)


def salted_sha256(c: ColumnLike, salt: str, sep: str = "_") -> Column:
    """SHA-256 of value + sep + salt; NULL stays NULL."""
    value = col(c).cast("string")
    return F.when(value.isNotNull(), F.sha2(F.concat(value, F.lit(sep), F.lit(salt)), 256))


def person_token(parts: Sequence[ColumnLike], salt: str, sep: str = "_") -> Column:
    """One salted hash over several identifying parts; NULL when any part is NULL."""
    cols = [col(p).cast("string") for p in parts]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.sha2(F.concat_ws(sep, *cols, F.lit(salt)), 256))


def trim_spaces(c: ColumnLike) -> Column:
    """Removes leading and trailing space characters only (tabs and case kept)."""
    return F.trim(col(c))


def upper_trim(c: ColumnLike) -> Column:
    return F.trim(F.upper(col(c)))


def digits_only(c: ColumnLike) -> Column:
    """Keeps the digits 0-9 of a value; NULL stays NULL."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def pattern_regex(fmt: str) -> str:
    """Regular expression of the exact text shape a datetime pattern accepts.

    Single letters (``M``, ``d``) take one or two digits, doubled letters
    exactly two, ``yyyy`` exactly four; other characters are literal.
    """
    out = []
    for run in re.finditer(r"(y+|M+|d+|[^yMd]+)", fmt):
        token = run.group(0)
        if token[0] == "y":
            out.append(r"[0-9]{4}" if len(token) >= 4 else r"[0-9]{2}")
        elif token[0] in "Md":
            out.append(r"[0-9]{1,2}" if len(token) == 1 else r"[0-9]{2}")
        else:
            out.append(re.escape(token))
    return "^" + "".join(out) + "$"


def parse_date(c: ColumnLike, fmt: str) -> Column:
    """Strict date parsing: text of exactly the pattern's shape naming a real day.

    Anything else (other formats, two-digit years, surrounding spaces, extra
    characters, impossible days such as 2/30/2019) gives NULL instead of an
    error, so the job also runs with ANSI mode on.
    """
    value = col(c)
    return F.when(value.rlike(pattern_regex(fmt)), F.try_to_date(value, fmt))


def first_matching_date(c: ColumnLike, formats: Sequence[str]) -> tuple[Column, Column]:
    """Date read with the first format that fits, and that format's text."""
    parsed = [parse_date(c, f) for f in formats]
    date = F.coalesce(*parsed)
    used = F.lit(None).cast("string")
    for fmt, p in reversed(list(zip(formats, parsed))):
        used = F.when(p.isNotNull(), F.lit(fmt)).otherwise(used)
    return date, used


def decimal_or_null(c: ColumnLike) -> Column:
    """Decimal number written with a point, as double; other text gives NULL."""
    value = F.trim(col(c))
    return F.when(value.rlike(DECIMAL_TEXT), value.try_cast("double"))


def integer_or_null(c: ColumnLike) -> Column:
    """Whole number as int; decimals, overflow and other text give NULL."""
    value = F.trim(col(c))
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast("int"))


def truncated_int(c: ColumnLike) -> Column:
    """Decimal number truncated toward zero ('45.0' gives 45); other text NULL."""
    return decimal_or_null(c).try_cast("int")


def date_key(c: ColumnLike) -> Column:
    """Calendar key of a date: ``yyyyMMdd`` text."""
    return F.date_format(col(c), "yyyyMMdd")


def calendar_age(as_of: ColumnLike, birth: ColumnLike) -> Column:
    """Difference of calendar years; birthdays are ignored."""
    return F.year(col(as_of)) - F.year(col(birth))


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole minutes elapsed, truncated toward zero; negative when end < start.

    10:00:30 to 10:20:00 gives 19. NULL when either time is NULL.
    """
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    # The remainder keeps the sign of the dividend, so subtracting it leaves
    # the multiple of one minute that lies toward zero.
    whole = micros - (micros % F.lit(60_000_000))
    return (whole / F.lit(60_000_000)).cast("bigint")


def prefix(c: ColumnLike, n: int) -> Column:
    return F.substring(col(c), 1, n)


def band(c: ColumnLike, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first ``value < bound`` that holds; NULL falls in the last band.

    ``labels`` has one more entry than ``bounds``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs one label more than bounds")
    value = col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_rank(c: ColumnLike, bounds: Sequence[float]) -> Column:
    """Ordinal of the band that ``band`` picks, for sorting bands by meaning."""
    value = col(c)
    expr = None
    for i, bound in enumerate(bounds):
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(bounds)))


def month_label(year: ColumnLike, month: ColumnLike) -> Column:
    """'YYYY-MM' label of a year and month number."""
    return F.concat(F.lpad(col(year).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(col(month).cast("string"), 2, "0"))


def round_half_up(c: ColumnLike, places: int) -> Column:
    """Half-up rounding to a number of decimal places, as double."""
    return F.round(col(c), places).cast("double")


def percent(part: ColumnLike, whole: ColumnLike, places: int = 2) -> Column:
    """part * 100 / whole, half-up rounded; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))
    return round_half_up(ratio, places)
