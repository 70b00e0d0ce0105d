"""Replace personal data in text by pseudonyms of the same format, with DataFrame functions only.

Phone, card, bank account, social security and IP numbers and dates are validated and then permuted within the set of
valid values by a keyed Feistel network: a value is split in two halves, and in each round one of them is
shifted by a keyed hash of the other. The result is a valid number of the same form, different values stay
different, and equal values stay equal in all documents. Email addresses get a keyed name instead.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
PLAIN_PHONE = r"[2-9]\d{2}[2-9]\d{6}"
WORLD_PHONE = r"\+[1-9](?:[ ./()-]{0,2}\d){7,14}"  # a country code and 8 to 15 digits in all
# Country, check digits and groups of four; only the first group may be all letters.
IBAN = (r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
        r"(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?")
CARD = r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19}"
SSN = r"\d{3}-\d{2}-\d{4}"
IP = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}"
# A match stands alone: no letter, digit or sign of a longer number touches it.
PATTERN = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}"
           rf"|(?<![\p{{L}}\p{{N}}.+-])(?:{PHONE}|{WORLD_PHONE}|{SSN}|{DATE}|{IP}|{CARD}|{PLAIN_PHONE}|{IBAN})(?![\p{{L}}\p{{N}}]|[.-]\d)")
KINDS = ("email", "phone", "card", "ssn", "ip", "date", "iban")

_ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1), (17, 4297)  # 1900 to 2099 has 17 * 4297 days
_DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", "/": "MM/dd/yyyy", r"\.": "dd.MM.yyyy"}


def permute(left: Column, right: Column, sizes: tuple[int | Column, int | Column], key: str, kind: str) -> Column:
    """The pair (left, right), each below its size, permuted under a key: a struct of l and r."""
    def hashed(value: Column, i: Column) -> Column:
        return F.xxhash64(F.sha2(F.concat_ws(" ", F.lit(key), F.lit(kind), i, value), 256))

    def step(acc: Column, i: Column) -> Column:
        first = F.pmod(acc["l"] + F.pmod(hashed(acc["r"], i), F.lit(sizes[0])), F.lit(sizes[0]))
        # One field at a time changes: the left half in even rounds, the right one in odd rounds.
        second = F.pmod(acc["r"] + F.pmod(hashed(acc["l"], i), F.lit(sizes[1])), F.lit(sizes[1]))
        even = i % 2 == 0
        return F.struct(F.when(even, first).otherwise(acc["l"]).alias("l"),
                        F.when(even, acc["r"]).otherwise(second).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""
    def add(acc: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        put = F.when(is_digit, F.substr(digits, acc["n"] + 1, F.lit(1))).otherwise(char)
        return F.struct(F.concat(acc["out"], put).alias("out"), (acc["n"] + is_digit.cast("int")).alias("n"))
    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("n")), add, lambda x: x["out"])


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right, the last excluded, doubled."""
    def add(acc: Column, i: Column) -> Column:
        d = F.substr(digits, -i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return acc + F.when(i % 2 == 0, twice).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _pad(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _email(value: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 16)
    return F.concat(F.lit("user"), name, F.lit("@example.invalid"))


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted; a country code stays."""
    digits = _digits(value)
    left, right = (F.substr(digits, F.lit(-a), F.lit(5)).cast("long") for a in (10, 5))
    code = F.substr(digits, F.lit(1), F.length(digits) - 10)
    return _fill(value, _with(permute(left, right, (10**5, 10**5), key, "phone"),
                              lambda p: F.concat(code, _pad(p["l"], 5), _pad(p["r"], 5))))


def _world_phone(value: Column, key: str) -> Column:
    """All digits but the first three, which hold the country code, are permuted."""
    digits = _digits(value)
    n = F.length(digits) - 3
    half = F.floor(n / 2).cast("int")

    def join(p: Column) -> Column:
        return F.concat(F.substr(digits, F.lit(1), F.lit(3)), F.lpad(p["l"].cast("string"), half, F.lit("0")),
                        F.lpad(p["r"].cast("string"), n - half, F.lit("0")))
    left, right = F.substr(digits, F.lit(4), half).cast("long"), F.substr(digits, half + 4).cast("long")
    sizes = (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), n - half).cast("long"))
    return _fill(value, _with(permute(left, right, sizes, key, "phone"), join))


def iban_rest(value: Column) -> Column:
    """The remainder by 97 of an account number, its first four characters moved to the end; 1 if valid."""
    bare = F.replace(value, F.lit(" "))
    moved = F.concat(F.substr(bare, F.lit(5)), F.substr(bare, F.lit(1), F.lit(4)))

    def add(acc: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55  # A is 10
        return F.when(char >= "A", acc * 100 + letter).otherwise(acc * 10 + F.ascii(char) - 48) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(add(acc, c)))


def _iban(value: Column, key: str) -> Column:
    """The last eight digits are permuted, and the two check digits are made to fit."""
    digits = _digits(value)
    left, right = (F.substr(digits, F.lit(-a), F.lit(4)).cast("long") for a in (8, 4))
    kept = F.substr(digits, F.lit(3), F.length(digits) - 10)

    def join(p: Column) -> Column:
        account = F.concat(kept, _pad(p["l"], 4), _pad(p["r"], 4))
        check = 98 - iban_rest(_fill(value, F.concat(F.lit("00"), account)))
        return F.concat(_pad(check, 2), account)
    return _fill(value, _with(permute(left, right, (10**4, 10**4), key, "iban"), join))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _card(value: Column, key: str) -> Column:
    """The last eight digits before the check digit are permuted, and the check digit is made to fit."""
    digits = _digits(value)
    left, right = (F.substr(digits, F.lit(-a), F.lit(4)).cast("long") for a in (9, 5))
    kept = F.substr(digits, F.lit(1), F.length(digits) - 9)

    def join(p: Column) -> Column:
        front = F.concat(kept, _pad(p["l"], 4), _pad(p["r"], 4))
        return F.concat(front, F.pmod(-luhn_sum(F.concat(front, F.lit("0"))), F.lit(10)).cast("string"))
    return _fill(value, _with(permute(left, right, (10**4, 10**4), key, "card"), join))


def _ssn(value: Column, key: str) -> Column:
    """Valid numbers have an area of 001 to 899 without 666, a group from 01 and a serial from 0001."""
    area, group, serial = (F.substr(value, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)

    def join(p: Column) -> Column:
        at = F.floor(p["l"] / 99) + 1
        return F.concat_ws("-", _pad(at + (at >= 666).cast("int"), 3), _pad(p["l"] % 99 + 1, 2), _pad(p["r"] + 1, 4))
    return _with(permute(place * 99 + group - 1, serial - 1, (898 * 99, 9999), key, "ssn"), join)


def _ip(value: Column, key: str) -> Column:
    part = [F.get(F.split(value, r"\."), F.lit(i)).cast("long") for i in range(4)]

    def join(p: Column) -> Column:
        return F.concat_ws(".", *(x.cast("string") for half in (p["l"], p["r"]) for x in (F.floor(half / 256), half % 256)))
    return _with(permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "ip"), join)


def _date(value: Column, key: str, form: str) -> Column:
    day = F.datediff(F.try_to_date(value, form), F.lit(_FIRST_DAY))

    def join(p: Column) -> Column:
        return F.date_format(F.date_add(F.lit(_FIRST_DAY), (p["l"] * _DAYS[1] + p["r"]).cast("int")), form)
    return _with(permute(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, key, "date"), join)


def _pseudonym(value: Column, key: str) -> Column:
    """(kind, text) for a match of ``PATTERN``; kind is null and the text stays if it is not valid."""
    digits, whole = _digits(value), lambda p: value.rlike(rf"\A(?:{p})\z")
    area = F.substr(value, F.lit(1), F.lit(3))
    dates = F.coalesce(*(F.when(value.rlike(mark) & F.year(F.try_to_date(value, form)).between(1900, 2099),
                                _date(value, key, form)) for mark, form in _DATE_FORMATS.items()))
    octets = F.forall(F.split(value, r"\."), lambda x: x.cast("int") <= 255)

    def found(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    return (F.when(value.contains("@"), found("email", _email(value, key)))
            .when(whole(PHONE) | whole(PLAIN_PHONE), found("phone", _phone(value, key)))
            .when(value.startswith("+"), found("phone", _world_phone(value, key)))
            .when(value.rlike("^[A-Z]") & (F.length(digits) >= 10) & (iban_rest(value) == 1), found("iban", _iban(value, key)))
            .when(whole(SSN) & ~area.isin("000", "666") & (area < "900") & ~value.rlike("-00-|-0000$"),
                  found("ssn", _ssn(value, key)))
            .when(whole(DATE) & dates.isNotNull(), found("date", dates))
            .when(whole(IP) & octets, found("ip", _ip(value, key)))
            .when(whole(CARD) & (luhn_sum(digits) % 10 == 0) & (F.length(F.regexp_replace(digits, "0", "")) > 0),
                  found("card", _card(value, key)))
            .otherwise(F.struct(F.lit(None).cast("string").alias("kind"), value.alias("text"))))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_<kind>`` counts what was.

    Numbers that match a form but are not valid stay, as does all other text, and account numbers with fewer
    than eight digits after the check digits. A null text stays null with counts of 0. Equal rows get equal
    results. Columns of ``docs`` other than ``text`` stay: if one is called ``n_phone``, the count is ``n_phone_``.
    Whoever knows ``key`` can undo the permutations, so keep it secret.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    own, taken = F.col(text), {c.lower() for c in docs.columns}

    def free(name: str) -> str:
        return free(name + "_") if name in taken else name
    made = free("found")
    found = F.transform(F.regexp_extract_all(own, F.lit(PATTERN), F.lit(0)), lambda m: _pseudonym(m, key))
    # The texts between the matches, and the replacements that follow them.
    gaps = docs.withColumn(made, F.when(own.rlike("[0-9@]"), found)).withColumn(
        text, F.when(F.size(made) > 0, F.array_join(F.zip_with(
            F.split(own, PATTERN, -1), F.col(made)["text"], lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""))
        .otherwise(own))
    counts = {free(f"n_{k}"): F.coalesce(_count(F.col(made)["kind"], k), F.lit(0)) for k in KINDS}
    return gaps.withColumns(counts).drop(made)


def _count(kinds: Column, kind: str) -> Column:
    return F.when(kinds.isNotNull(), F.size(F.filter(kinds, lambda k: k == kind)))


def pseudonymise_table(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and what was replaced.

    Without a ``key``, a new one is drawn and forgotten: equal values are then linked within this result only.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or secrets.token_hex(32))
