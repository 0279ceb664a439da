"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

Method: a keyed Feistel permutation. A value is found by its pattern and
validated (check digit, calendar date, octet range), read as a number, split
into two halves and permuted within its own format: ten rounds add a keyed hash
of one half to the other. The result is again a valid value of that format, and
because the permutation depends only on the key, equal values get equal
pseudonyms in every document while different values stay different.

Covered: payment card numbers, telephone numbers (grouped 3-3-4, or in any
grouping behind + and a country code), IPv4 addresses, and dates of the years
1900 to 2100 written year first (1984-12-31), day first or month first
(31.12.1984, 12/31/1984, 31-12-1984). A day has one pseudonym however it is
written; 3/4/1984 is read month first, 3.4.1984 day first. E-mail addresses have
no numeric format; they become a keyed hash at a reserved domain. Everything
else in a text stays as it is.

All work is done by built-in SQL functions.

Defined results: a null text stays null, an empty one empty; every row gives
one row, repeated or without an id; an empty table gives an empty result.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables

#: Session setting that holds the secret; without it pseudonyms can be linked by anyone who knows this code.
KEY_SETTING = "spark.paystream.pseudonym.key"
DEFAULT_KEY = "not-a-secret"
ROUNDS = 10

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
DATE = r"(?<![\p{L}\p{N}-])\d{4}-\d{2}-\d{2}(?![\p{L}\p{N}-])"
YEAR_LAST = r"(?<![\p{L}\p{N}]|[\p{L}\p{N}][./-])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/|\d{1,2}-\d{1,2}-)\d{4}(?![./-]?[\p{L}\p{N}])"
ADDRESS = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\p{N}])"
PHONE = r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\p{N}])"
#: Country codes; their first digits tell how long they are.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d)"
#: 8 to 15 digits with the country code.
INTERNATIONAL = rf"(?<![\p{{L}}\p{{N}}+])(?=\+\d(?:[ ./()-]{{0,2}}\d){{7,14}}(?![\p{{L}}\p{{N}}])){COUNTRY}(?:[ ./()-]{{0,2}}\d){{5,14}}(?![\p{{L}}\p{{N}}])"
CARD = r"(?<![\p{L}\p{N}])(?:\d{13,18}\d|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])"
ANY = "|".join([EMAIL, DATE, YEAR_LAST, ADDRESS, PHONE, INTERNATIONAL, CARD])

FIRST_DATE = "1900-01-01"
#: Days up to the 12th of a month are permuted among those of 202 years, later ones among the first 211 * 211 such days (up to 2101).
EARLY_HALVES = (202, 144)
LATE_HALVES = (211, 211)


def permuted(value: Column, left: int, right: int, kind: str, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``."""

    def noise(half: Column, turn: Column, size: int) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def step(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.struct(
            F.when(turn % 2 == 0, (a + noise(b, turn, left)) % left).otherwise(a).alias("a"),
            F.when(turn % 2 == 1, (b + noise(a, turn, right)) % right).otherwise(b).alias("b"),
        )

    value = value.cast("long")
    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda halves: halves["a"] * right + halves["b"])


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string whose last digit is the check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)))
    return F.aggregate(each, F.lit(0).cast("long"), lambda total, d: total + d)


def laid_out(digits: Column, pattern: Column) -> Column:
    """Put ``digits`` one by one in the places of the digits of ``pattern``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def put(done: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["at"], F.lit(1))).otherwise(char)).alias("text"),
            (done["at"] + digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(pattern, ""), start, put, lambda done: done["text"])


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    # the last eight digits and the ones before them, of which there are 4 to 10
    moved = F.lit(None).cast("string")
    for length in range(12, 19):
        new = F.lpad(permuted(body, 10 ** (length - 8), 10**8, f"card{length}", key).cast("string"), length, "0")
        moved = F.when(F.length(body) == length, new).otherwise(moved)
    checked = F.concat(moved, F.pmod(-check_sum(F.concat(moved, F.lit("0"))), F.lit(10)).cast("string"))
    return F.when(check_sum(digits) % 10 == 0, laid_out(checked, value)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, rf"^\+\d{{1,3}}(?=[ .(-])|^{COUNTRY}", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    digits = F.regexp_replace(rest, "[^0-9]", "")
    moved = digits
    for length in range(5, 16):
        kind = "phone" if length == 10 else f"phone{length}"
        new = F.lpad(permuted(digits, 10 ** (length // 2), 10 ** (length - length // 2), kind, key).cast("string"), length, "0")
        moved = F.when(F.length(digits) == length, new).otherwise(moved)
    return F.concat(country, laid_out(moved, rest))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = permuted(number, 1 << 16, 1 << 16, "address", key)
    octets = F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: (F.floor(new / F.pow(F.lit(2.0), s)) % 256).cast("string"))
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(octets, ".")).otherwise(value)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _other_day(date: Column, key: str) -> Column:
    """Another date; days up to the 12th and later days each stay among themselves.

    A date whose day and month can be taken for each other therefore becomes
    another such date, and no two dates written alike get the same pseudonym.
    """
    start = F.lit(FIRST_DATE).cast("date")
    months = (F.year(date) - 1900) * 12 + F.month(date) - 1
    early = permuted(months * 12 + F.day(date) - 1, *EARLY_HALVES, "early date", key)
    late = permuted(F.datediff(date, start) - 12 * (months + 1), *LATE_HALVES, "late date", key)

    def early_day(n: Column) -> Column:
        return F.date_add(F.add_months(start, F.floor(n / 12).cast("int")), (n % 12).cast("int"))

    def late_day(n: Column) -> Column:
        # a month has 18.44 later days on average; the estimate is at most one month off
        about = F.floor(n / 18.4369).cast("int")
        begun = F.filter(F.sequence(about - 1, about + 1), lambda m: F.datediff(F.add_months(start, m), start) - 12 * m <= n)
        return F.date_add(start, (n + 12 * (F.array_max(begun) + 1)).cast("int"))

    return F.when(F.day(date) <= 12, _once(early, early_day)).otherwise(_once(late, late_day))


def _date(value: Column, key: str) -> Column:
    parts, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    a, b, c = (parts[i] for i in range(3))
    year_first = F.length(a) == 4
    day_first = (a.cast("int") > 12) | ((mark == ".") & (b.cast("int") <= 12))
    date = F.when(year_first, value).when(day_first, F.concat_ws("-", c, b, a)).otherwise(F.concat_ws("-", c, a, b)).try_cast("date")

    def written(day: Column) -> Column:
        d, m = (F.when((F.length(value) == 10) & (part < 10), F.concat(F.lit("0"), part.cast("string"))).otherwise(part.cast("string")) for part in (F.day(day), F.month(day)))
        y = F.year(day).cast("string")
        return F.when(year_first, F.concat_ws("-", y, m, d)).when(day_first, F.concat(d, mark, m, mark, y)).otherwise(F.concat(m, mark, d, mark, y))

    return F.when(F.year(date).between(1900, 2100), _once(_once(date, lambda d: _other_day(d, key)), written)).otherwise(value)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16), F.lit("@example.org"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail validation stay."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{1,2}([./-])\d{1,2}\2\d{4})$"), _date(value, key))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with the personal values in ``text_col`` replaced."""
    text = F.col(text_col)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    pieces = F.zip_with(F.split(text, ANY, -1), values, lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The session's secret; without one a published key is used, with a warning."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms use a published key, so anyone can undo them", stacklevel=2)
    return key or DEFAULT_KEY


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by linked pseudonyms."""
    return pseudonymised(tables.read(spark, tables_dir, "documents"), session_key(spark))
