"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes each value within its own format, so a card number stays a valid
card number, a date a date, and equal values get equal pseudonyms in every document without any
shared table. Only values that validate are touched: card numbers and bank accounts by their check
digits, dates by the calendar, network addresses by their range. Values set under a label such as
``token`` or ``password``, quoted or not, keep their alphabet.

Whoever has the key can turn pseudonyms back, so it is never part of the code: it comes from the caller,
and :func:`corpus_key` makes up a new one where the environment names none.

A null text stays null, an empty one empty; texts are read whole. Repeated rows get equal pseudonyms.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.tables import documents, with_columns

ROUNDS = 8
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY

#: What stands between a label and its value. Without a quote only a value with a digit is a secret, as prose has colons too.
_SETS = r"""["']?[^\S\n]*[=:][^\S\n]*(?:["']|(?=[^\s"'&,;<>]*\d))"""
PATTERN = re.compile(
    rf"""(?:token|secret|api[_-]?key){_SETS}(?P<secret>[0-9A-Za-z+/_-]{{16,}})"""
    rf"""|password{_SETS}(?P<password>(?<=["'])[^\s"']{{6,}}|[^\s"'&,;<>]{{6,}})"""
    r"""|(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"""
    r"""|(?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?\b)"""
    r"""|(?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./-])\d{2}\6\d{4})(?![\d/-]|\.\d))"""
    r"""|(?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"""
    r"""|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-]))"""
    r"""|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"""
    r"""|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\11\d{4}\11\d{1,7}|\d{4}([ -])\d{6}\12\d{5})(?!\d))""",
    re.IGNORECASE,
)
HINT = re.compile(r"""[\d@]|[=:][^\S\n]*["']""")


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1: a balanced Feistel network, walked until it lands inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    width, mask = (half + 7) // 8, (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(ROUNDS):
            seen = b"%s/%d/%d/" % (kind.encode(), size.bit_length(), turn) + right.to_bytes(width, "big")
            left, right = right, left ^ (int.from_bytes(hashlib.shake_128(key + seen).digest(width), "big") & mask)
        number = left << half | right
        if number < size:
            return number


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALPHABET = {c: a for a in (_DIGITS, _LOWER, _UPPER) for c in a}
_HEX = {c: a for a in ("0123456789abcdef",) for c in a}
_UPPER_HEX = {c: a for a in ("0123456789ABCDEF",) for c in a}


def permute_text(text: str, key: bytes, kind: str, alphabets: dict[str, str] | None = None) -> str:
    """Permute a text's letters and digits within their alphabets; other characters stay."""
    alphabets = alphabets or _ALPHABET
    places = [(i, alphabets[c]) for i, c in enumerate(text) if c in alphabets]
    number, size = 0, 1
    for i, alphabet in places:
        number, size = number * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
    if size == 1:
        return text
    number, out = permute(number, size, key, kind), list(text)
    for i, alphabet in reversed(places):
        number, digit = divmod(number, len(alphabet))
        out[i] = alphabet[digit]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


#: Characters of an account number by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _iban_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(found: str) -> str:
    """The account number that ``found`` starts with, without the words after it; else its first word.

    Countries without a known size have the longest account whose check digits are right.
    """
    size = IBAN_SIZES.get(found[:2].upper())
    ends = [i for i, c in enumerate(found) if c == " "]
    for end in [len(found), *reversed(ends)]:
        account = found[:end].replace(" ", "").upper()
        if len(account) == (size or len(account)) and _iban_rest(account) == 1:
            return found[:end]
    return found[: ends[0]] if ends else found


def _in_place(shape: str, characters: str) -> str:
    """Put new letters and digits where those of ``shape`` stand."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute_text(digits[:-1], key, "card")
    return _in_place(value, body + luhn_digit(body))


def _iban(value: str, key: bytes) -> str | None:
    account = value.replace(" ", "").upper()
    if not 15 <= len(account) <= 34 or _iban_rest(account) != 1:
        return None
    body = permute_text(account[4:], key, "iban")
    return _in_place(value, f"{account[:2]}{98 - _iban_rest(f'{account[:2]}00{body}'):02d}{body}")


def _date(value: str, key: bytes) -> str | None:
    orders = ["%Y-%m-%d"] if value[4] == "-" else [f"%d{value[2]}%m{value[2]}%Y", f"%m{value[2]}%d{value[2]}%Y"]
    for order in orders:
        try:
            day = dt.datetime.strptime(value, order).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            new = None
            # Month-first dates stay among those that cannot be read day first, so no two dates become one.
            while new is None or order.startswith("%m") and new.day <= 12:
                day = permute(day, DAYS, key, "date")
                new = dt.date.fromordinal(FIRST_DAY + day)
            return new.strftime(order)
    return None


def _address(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "address").to_bytes(4, "big")))


def _email(value: str, key: bytes) -> str:
    name, _, domain = value.lower().rpartition("@")
    host, _, top = domain.rpartition(".")
    return f"{permute_text(f'{name}@{host}', key, 'email')}.{top}"


def _phone(value: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+?", value)[0]
    digits = permute_text(re.sub(r"\D", "", value[len(code) :]), key, f"phone{code}")
    return code + _in_place(value[len(code) :], digits)


def _secret(value: str, key: bytes) -> str:
    alphabet = next((a for a in (_HEX, _UPPER_HEX) if all(c in a for c in value)), None)
    return permute_text(value, key, "secret", alphabet)


RULES: dict[str, Callable[[str, bytes], str | None]] = {
    "card": _card, "iban": _iban, "date": _date, "address": _address, "email": _email, "phone": _phone,
    "ssn": lambda value, key: permute_text(value, key, "ssn"), "secret": _secret, "password": _secret,
}


def replace_private(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms in place of private values, and how many there are.

    No value spans lines, and each holds a digit, an at sign or a quoted setting, so other lines are
    passed over.
    """
    count, parts, done = 0, [], 0
    while hint := HINT.search(text, done):
        start = max(done, text.rfind("\n", done, hint.start()) + 1)
        end = text.find("\n", hint.end())
        end = len(text) if end < 0 else end
        parts.append(text[done:start])
        line, at = text[start:end], 0
        while match := PATTERN.search(line, at):
            kind, start = match.lastgroup, match.start(match.lastgroup)
            value = _account(match[kind]) if kind == "iban" else match[kind]
            new = RULES[kind](value, key)
            count += new is not None
            parts += line[at:start], value if new is None else new
            at = start + len(value)
        parts.append(line[at:])
        done = end
    return "".join([*parts, text[done:]]), count


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_private``, the number of values replaced.

    All other columns stay as they are; an ``n_private`` column of the input is replaced.
    """
    docs = docs.drop("n_private")
    place, secret = docs.columns.index("text"), key.encode()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if t is None else replace_private(t, secret) for t in batch.column("text").to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([n for _, n in done], pa.int32())], names=[*batch.schema.names, "n_private"]
            )

    return docs.mapInArrow(rows, with_columns(docs.schema, "n_private int"))


def corpus_key() -> str:
    """The secret in CORPUS_KEY, which links pseudonyms across runs, or one made up for this call."""
    return os.environ.get("CORPUS_KEY") or secrets.token_hex(32)


def run_pseudonymize(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its private values replaced."""
    return pseudonymize(documents(spark, tables), corpus_key()).select("doc_id", "text", "n_private")
