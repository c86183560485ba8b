"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A value is found by its format and then validated (check digits, ranges, calendar), so that
other numbers stay as they are. Its pseudonym comes from a keyed Feistel network: the value is
split in two halves, and each in turn is shifted by a keyed hash of the other. That permutes the
values of a format, so equal values get equal pseudonyms in all documents, different values differ,
and whoever has the key can undo it. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import unused_name

#: What each kind of value looks like in a text.
FORMATS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\w+])\+?[0-9]{0,3} ?\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}(?!\w)"
    r"|(?<![\w+])\+[1-9](?:[ .-]?(?:\(0\) ?)?[0-9]){7,14}(?!\w|[.-][0-9])"
    r"|(?<![\w+]|[0-9][.-])(?:1[ .-])?(?:[0-9]{3}-[0-9]{3}-|[0-9]{3}\.[0-9]{3}\.|[0-9]{3} [0-9]{3}[ -])[0-9]{4}(?!\w|[.-][0-9]| [0-9]{3})",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w/-]|\.[0-9])",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
    "national": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w]|-[0-9])",
}
_ANY = "|".join(FORMATS.values())
_ROUNDS = 8
#: Country codes: one digit, one of the pairs, or three digits.
_CODES = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: The part of a telephone number that stays: the country code, and a zero in brackets after it.
_COUNTRY = rf"^(?:\+{_CODES}(?: ?\(0\))?|[0-9]{{1,3}} ?(?=\([0-9]{{3}}\))|1(?=[ .-]))"


def _shift(half: Column, other: Column, key: Column, step: Column) -> Column:
    """Each digit and ASCII letter of ``half`` moved within its kind by a hash of ``other``."""
    noise = F.sha2(F.concat_ws("|", key, step.cast("string"), other), 256)

    def move(i: Column) -> Column:
        char = F.substring(half, i, F.lit(1))
        by = F.conv(F.substring(noise, (i - 1) % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(char)
        moved = lambda first, size: F.char((code - first + by) % size + first)
        return (
            F.when(char.rlike("^[0-9]$"), moved(48, 10))
            .when(char.rlike("^[a-z]$"), moved(97, 26))
            .when(char.rlike("^[A-Z]$"), moved(65, 26))
            .otherwise(char)
        )

    places = F.when(F.length(half) > 0, F.sequence(F.lit(1), F.length(half))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, move), "")


def permuted_text(value: Column, key: Column) -> Column:
    """``value`` with its digits and ASCII letters permuted, other characters and case in place."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))

    def turn(state: Column, step: Column) -> Column:
        a, b = state["a"], state["b"]
        first = F.struct(_shift(a, b, key, step).alias("a"), b.alias("b"))
        second = F.struct(a.alias("a"), _shift(b, a, key, step).alias("b"))
        return F.when(step % 2 == 0, first).otherwise(second)

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), halves, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, high: int, low: int, key: Column) -> Column:
    """``value``, a number under ``high * low``, permuted among all such numbers."""

    def noise(other: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, step.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def turn(state: Column, step: Column) -> Column:
        a, b = state["a"], state["b"]
        first = F.struct(((a + noise(b, step)) % high).alias("a"), b.alias("b"))
        second = F.struct(a.alias("a"), ((b + noise(a, step)) % low).alias("b"))
        return F.when(step % 2 == 0, first).otherwise(second)

    value = value.cast("long")
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), halves, turn, lambda s: s["a"] * low + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right, but the last, doubled."""

    def worth(char: Column, i: Column) -> Column:
        twice = char.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    chars = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(chars, worth), F.lit(0), lambda a, b: a + b)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``; what stands between them stays."""

    def place(char: Column, i: Column) -> Column:
        nth = F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(char.rlike("^[0-9]$"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), place), "")


def _card(value: Column, key: Column) -> Column:
    """Another number with right check digit."""
    digits = _digits(value)
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = ((10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")
    return _refilled(value, F.concat(body, check))


def _national(value: Column, key: Column) -> Column:
    """Another number with a valid area: 001 to 899 but for 666, counted without gaps."""
    area, rest = F.substring(value, 1, 3).cast("long"), F.substring(_digits(value), 4, 6).cast("long")
    number = (area - 1 - (area > 666).cast("long")) * 1_000_000 + rest
    new = permuted_number(number, 898, 1_000_000, key)
    area = F.floor(new / 1_000_000) + 1
    area = area + (area >= 666).cast("long")
    return _refilled(value, F.concat(F.lpad(area.cast("string"), 3, "0"), F.lpad((new % 1_000_000).cast("string"), 6, "0")))


def _ip(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    new = permuted_number(number, 1 << 16, 1 << 16, key)
    return F.concat_ws(".", *[(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)])


_FIRST_DAY = "1900-01-01"
_DAYS = (17, 4297)  # 73,049 days up to the end of 2099


def _day(value: Column) -> Column:
    """Days since 1900 of a date in one of the three formats; null when it is none."""
    digits = _digits(value)
    year_last = F.concat_ws("-", F.substring(digits, 5, 4), F.substring(digits, 3, 2), F.substring(digits, 1, 2))
    date = F.when(value.contains("-"), value).otherwise(year_last)
    day = F.datediff(F.try_to_timestamp(date, F.lit("yyyy-MM-dd")).cast("date"), F.lit(_FIRST_DAY).cast("date"))
    return F.when((day >= 0) & (day < _DAYS[0] * _DAYS[1]), day)


def _date(value: Column, key: Column) -> Column:
    new = F.date_add(F.lit(_FIRST_DAY).cast("date"), permuted_number(_day(value), *_DAYS, key).cast("int"))
    mark = F.substring(value, 3, 1)
    return F.when(value.contains("-"), F.date_format(new, "yyyy-MM-dd")).otherwise(
        F.concat(F.date_format(new, "dd"), mark, F.date_format(new, "MM"), mark, F.date_format(new, "yyyy"))
    )


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by its format; the value itself when it is not valid."""
    is_a = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in FORMATS.items()}
    at = F.locate("@", value)
    octets = F.split(value, r"\.")
    area = F.substring(value, 1, 3)
    country = F.regexp_extract(value, _COUNTRY, 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return (
        F.when(is_a["email"], F.concat(permuted_text(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value))))
        .when(is_a["phone"], F.concat(country, _refilled(number, permuted_text(_digits(number), key))))
        .when(is_a["date"], F.coalesce(_date(value, key), value))
        .when(is_a["ip"], F.when(F.forall(octets, lambda x: x.cast("int") < 256), _ip(value, key)).otherwise(value))
        .when(is_a["national"], F.when(~area.isin("000", "666") & ~area.startswith("9"), _national(value, key)).otherwise(value))
        .when(is_a["card"], F.when(_luhn_sum(_digits(value)) % 10 == 0, _card(value, key)).otherwise(value))
        .otherwise(value)
    )


def with_pseudonyms(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal values in its texts replaced, and ``n_replaced``, their number.

    Covers e-mail names, telephone numbers (international ones with + and 8 to 15 digits, and those of
    3, 3 and 4 digits), IPv4 addresses, card numbers with right check digit,
    national numbers of the form 123-45-6789 and calendar dates from 1900 to 2099. ``key`` is a
    secret; the same key gives the same pseudonyms, however a number is written. A pseudonym may by chance equal its value,
    as in any permutation.

    All rows stay, repeated ones too; a null text stays null and an empty one empty, with 0
    replaced. Other columns are passed on; one named ``n_replaced`` is replaced.
    """
    text, secret = F.col(text_column), F.lit(key)
    values = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    found = F.when(text.rlike("[0-9@]"), values).otherwise(F.array().cast("array<string>"))
    found_name, new_name = unused_name(docs, "found"), unused_name(docs, "new")
    marked = docs.withColumn(found_name, F.coalesce(found, F.array().cast("array<string>")))
    marked = marked.withColumn(new_name, F.transform(found_name, lambda v: pseudonym(v, secret)))
    pieces = F.zip_with(F.split(text, _ANY, -1), new_name, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = F.when(F.size(found_name) > 0, F.array_join(pieces, "")).otherwise(text)
    pairs = F.zip_with(found_name, new_name, lambda old, new: (old != new).cast("int"))
    n = F.aggregate(pairs, F.lit(0), lambda a, b: a + b)
    return marked.withColumn(text_column, changed).withColumn("n_replaced", n).drop(found_name, new_name)
