"""Scalar column expressions shared by the analyses.

Everything here returns a ``Column`` made of built-in Spark functions, so it runs inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.schemas import AMOUNT

SECONDS_PER_DAY = 86400

# An integer text: optional sign and decimal digits, white space allowed around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A number in exponent form: mantissa with an optional fraction, then e/E and an exponent.
EXPONENT_TEXT = r"^\s*([+-]?)([0-9]*)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone.

    Uses floor division on integers, so a time exactly at midnight belongs to the new day and
    negative times fall on the right side of the epoch. A time too far out for a calendar date
    gives null rather than failing the job.
    """
    ts = _col(epoch_seconds)
    day = ((ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(day)


def month_start_of(epoch_seconds: Column | str) -> Column:
    """First day (a DATE) of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(utc_date(epoch_seconds), "MM")


def month_label(date: Column | str) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def utc_month(epoch_seconds: Column | str) -> Column:
    """'YYYY-MM' label of the UTC calendar month of an epoch-seconds value."""
    return month_label(utc_date(epoch_seconds))


def amount_to_double(amount: Column | str) -> Column:
    """Convert an exact amount (decimal) to double once, after any summing."""
    return _col(amount).cast("double")


def value_band(amount: Column | str) -> Column:
    """Order of magnitude of a non-negative amount: its number of decimal digits, 0 for 0."""
    a = _col(amount)
    digits = F.length(F.abs(a).cast("string"))
    return F.when(a == 0, F.lit(0)).otherwise(digits).cast("int")


def split_fields(line: Column | str) -> Column:
    """Split a raw export line on every comma; quotes have no meaning, trailing empties stay."""
    return F.split(_col(line), ",", -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when out of range (never raises)."""
    return F.get(_col(fields), index)


def nullif_empty(text: Column | str) -> Column:
    """Null for an empty field, the text unchanged otherwise."""
    t = _col(text)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an integer that fits in 64 bits; false (never null) otherwise."""
    t = _col(text)
    ok = t.rlike(INTEGER_TEXT) & F.trim(t).try_cast("long").isNotNull()
    return F.coalesce(ok, F.lit(False))


def integer_text_value(text: Column | str) -> Column:
    """The 64-bit value of an integer text, null for anything else."""
    t = _col(text)
    return F.when(is_integer_text(t), F.trim(t).try_cast("long"))


def whole_amount_value(text: Column | str) -> Column:
    """Exact value of an amount text, or null.

    Accepts an integer text or a number in exponent form whose value is whole (such as
    ``25e+18`` or ``2.5e19``) and reads it exactly as ``decimal(38,0)``; a fractional value,
    anything else, or a value beyond 38 digits gives null.

    For the exponent form ``W.Fe<x>`` the value is whole when the fraction without trailing
    zeros has at most ``x`` digits, or, for a negative ``x``, when there is no fraction and the
    whole part ends in at least ``-x`` zeros. The value itself comes from the exact decimal
    cast, which reads exponent notation without rounding once it is known to be whole.
    """
    t = _col(text)
    trimmed = F.trim(t)
    integer = F.when(t.rlike(INTEGER_TEXT), trimmed.try_cast(AMOUNT))

    whole = F.regexp_extract(t, EXPONENT_TEXT, 2)
    frac = F.regexp_extract(t, EXPONENT_TEXT, 3)
    exp = F.regexp_extract(t, EXPONENT_TEXT, 4).try_cast("int")
    frac_digits = F.length(F.regexp_replace(frac, "0+$", ""))
    whole_zeros = F.length(whole) - F.length(F.regexp_replace(whole, "0+$", ""))
    is_whole = (frac_digits <= exp) | (
        (frac_digits == 0) & ((whole_zeros >= -exp) | whole.rlike("^0*$"))
    )
    has_digits = (F.length(whole) + F.length(frac)) > 0
    exponent_form = F.when(
        t.rlike(EXPONENT_TEXT) & has_digits & is_whole,
        trimmed.try_cast(AMOUNT),
    )
    return F.coalesce(integer, exponent_form)


def json_fragment(value: Column | str) -> Column:
    """JSON text of one value of any type (string quoted and escaped, number bare, null)."""
    return F.regexp_extract(F.to_json(F.array(_col(value))), r"^\[(.*)\]$", 1)


def positional_json(*parts) -> Column:
    """JSON array text of ``parts`` without white space; a list or tuple part nests an array.

    For example ``positional_json("address", ["total", F.lit("contract")])`` gives
    ``["0xa",[4.0E20,"contract"]]``.
    """
    def fragment(part):
        if isinstance(part, (list, tuple)):
            return F.concat(F.lit("["), F.concat_ws(",", *[fragment(p) for p in part]), F.lit("]"))
        return json_fragment(part)

    return fragment(list(parts))


def pair_json(key: Column | str, number: Column | str) -> Column:
    """JSON text of a two-element array ``[key, number]`` without white space.

    The key is written as a JSON string and the number in the JSON form of its type (an integer
    for counts, a double such as ``3.0E20`` for means).
    """
    return positional_json(_col(key).cast("string"), number)
