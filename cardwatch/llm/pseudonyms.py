"""Replace personal data in texts by keyed pseudonyms of the same format.

Each value is checked (Luhn digit, calendar date, octets), turned into a number,
permuted by a Feistel network over all values of its format, and written back.
Equal values get equal pseudonyms in every document, and the key's holder can undo it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from .batches import with_text_columns

ROUNDS, BLOCK = 8, 64
LETTERS, CAPITALS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
HEX, HEX_MIXED = ("0123456789abcdef",), ("abcdef", "ABCDEF", DIGITS)
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

HEX_SECRET = re.compile(r"(?<![0-9a-fA-F])(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}(?![0-9a-fA-F])")
#: What is replaced.  Patterns are tried in this order at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": rf"\bAKIA[0-9A-Z]{{16}}\b|{HEX_SECRET.pattern}|(?<=password=)[^\s]{{4,}}",
    "day": r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "digits": r"(?<![\d-])\d(?:\d|[ -](?!\d\d/)\d){12,}(?![\d-]|\.\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])",
}
FINDER = re.compile("|".join(f"(?P<{k}>{v})" for k, v in PATTERNS.items()))
#: What a run of digits holds besides cards: a card's security code right after it, or any other value.
REST = re.compile("|".join(f"(?P<{k}>{v})" for k, v in ({"code": r"\A[ -]\d{3,4}(?=[ -]?\Z)"} | PATTERNS).items() if k != "digits"))
#: How card numbers are grouped.
CARDS = [re.compile(rf"(?<!\d)(?:{x})(?!\d)") for x in (
    r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{13,19}", r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{3}")]
#: Digits that are replaced at most until a piece of a run can be undone.
TRIED_DIGITS = 200_000
#: Every match of a pattern holds one of these, so texts without them need no closer look.
HINT = re.compile(r"\d|@|AKIA|password=")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 to size - 1: a Feistel network, repeated until it lands inside."""
    side = isqrt(size - 1) + 1 if size > 1 else 1
    while True:
        left, right = divmod(value, side)
        for i in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
            held = left if back else right
            mixed = int.from_bytes(blake2b(b"%d|%d|%d" % (i, size, held), key=key, digest_size=32).digest())
            if back:
                left, right = (right - mixed) % side, left
            else:
                left, right = right, (left + mixed) % side
        value = left * side + right
        if value < size:
            return value


def respell(text: str, key: bytes, back: bool = False, alphabets: tuple[str, ...] = (LETTERS, CAPITALS, DIGITS)) -> str:
    """Permute letters and digits together, each within its alphabet; other characters stay.

    Longer texts are permuted in blocks of 64 characters.
    """
    if len(text) > BLOCK:
        return "".join(respell(text[i:i + BLOCK], key, back, alphabets) for i in range(0, len(text), BLOCK))
    sets = [next((s for s in alphabets if c in s), None) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, back), list(text)
    for i in range(len(text) - 1, -1, -1):
        if s := sets[i]:
            value, at = divmod(value, len(s))
            out[i] = s[at]
    return "".join(out)


def luhn(digits: str) -> int:
    """The check digit that makes a number of ``digits`` and it valid."""
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in digits[::-2])
    return -(doubled + sum(map(int, digits[-2::-2]))) % 10


def fill(shape: str, digits: str) -> str:
    """Write ``digits`` in the places of those of ``shape``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn(digits[:-1]) == int(digits[-1]):
        head = respell(digits[:-1], key, back)
        return fill(text, head + str(luhn(head)))
    # Without a valid check digit it may still be a mistyped or made-up number; it stays invalid.
    while True:
        digits = respell(digits, key, back)
        if luhn(digits[:-1]) != int(digits[-1]):
            return fill(text, digits)


def card_places(text: str) -> list[tuple[int, int]]:
    """Where a run of digits has a card's grouping and a valid check digit, from left to right."""
    found, at = [], 0
    while at < len(text):
        for m in filter(None, (x.match(text, at) for x in CARDS)):
            digits = re.sub(r"\D", "", m[0])
            if luhn(digits[:-1]) == int(digits[-1]):
                found.append(m.span())
                at = m.end() - 1
                break
        at += 1
    return found


def run_of_digits(text: str, key: bytes, back: bool) -> tuple[str, int]:
    """Replace each card in a run of digits as if it stood alone, and other values between them."""
    out, at, done = [], 0, 0
    for begin, end in [*card_places(text), (len(text), len(text))]:
        new, n = up_to_card(text[at:end], begin - at, key, back)
        out.append(new)
        at, done = end, done + n
    return "".join(out), done


def up_to_card(text: str, begin: int, key: bytes, back: bool) -> tuple[str, int]:
    """Replace the values of a piece of a run that has one card, from ``begin`` to its end, or none.

    If the new digits happen to read as other cards, all are replaced once more, so that the piece
    can be undone.  Only a card right after another group of four digits can so get another pseudonym.
    Pieces of several hundred digits without any card are hidden too, but can't always be undone.
    """
    places = [(begin, len(text))] if begin < len(text) else []
    for _ in range(1 + TRIED_DIGITS // max(len(text), 1)):
        rest, done = replace_matches(REST, text[:begin], key, back)
        text = rest + (pseudonym("card", text[begin:], key, back) if places else "")
        if card_places(text) == places:
            break
    return text, done + len(places)


def day(text: str, key: bytes, back: bool) -> str | None:
    """A date's pseudonym in the same spelling.  Slashed dates have the day first, or the month if only that gives a date."""
    parts = [int(x) for x in re.split("[-/]", text)]
    month_first = text[4] != "-" and parts[1] > 12
    year, month, of_month = parts if text[4] == "-" else (parts[2], parts[0], parts[1]) if month_first else parts[::-1]
    try:
        at = date(year, month, of_month).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= at <= LAST_DAY:
        return None
    while True:
        at = FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, back)
        new = date.fromordinal(at)
        if not month_first:
            return new.isoformat() if text[4] == "-" else f"{new.day:02d}/{new.month:02d}/{new.year}"
        if new.day > 12:  # or it would read as another date
            return f"{new.month:02d}/{new.day:02d}/{new.year}"


def address(text: str, key: bytes, back: bool) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    new = permute(int.from_bytes(bytes(octets)), 1 << 32, key, back)
    return ".".join(map(str, new.to_bytes(4)))


def email(text: str, key: bytes, back: bool) -> str:
    name, _, host = text.rpartition("@")
    inner, _, top = host.rpartition(".")
    return f"{respell(name, key, back)}@{respell(inner, key, back)}.{top}"


def secret(text: str, key: bytes, back: bool) -> str:
    if text.startswith("AKIA"):
        return text[:4] + respell(text[4:], key, back)
    if not HEX_SECRET.fullmatch(text):
        return respell(text, key, back)
    if text not in (text.lower(), text.upper()):
        return respell(text, key, back, HEX_MIXED)
    # Both spellings of a value get the same pseudonym, each in its own case.
    new = respell(text.lower(), key, back, HEX)
    while not HEX_SECRET.fullmatch(new):  # it would not be found again
        new = respell(new, key, back, HEX)
    return new.upper() if text.isupper() else new


def phone(text: str, key: bytes, back: bool) -> str:
    head = re.match(r"\+\d{1,3}[ .-]?|", text)[0]  # the country code stays
    return head + respell(text[len(head):], key, back)


WRITERS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": email, "secret": secret, "day": day, "address": address, "card": card,
    "social": respell, "code": respell, "phone": phone}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym; None if it is no valid value of its kind."""
    return WRITERS[kind](text, blake2b(kind.encode(), key=key, digest_size=32).digest(), back)


def replace_matches(finder: re.Pattern, text: str, key: bytes, back: bool) -> tuple[str, int]:
    done = 0

    def one(m: re.Match) -> str:
        nonlocal done
        if m.lastgroup == "digits":
            new, n = run_of_digits(m[0], key, back)
        else:
            new = pseudonym(m.lastgroup, m[0], key, back)
            n = new is not None
        done += n
        return m[0] if new is None else new

    return finder.sub(one, text), done


def replace(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many there are.  ``back`` puts the values in again."""
    return replace_matches(FINDER, text, key, back) if text and HINT.search(text) else (text, 0)


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """Replace ``text`` by its pseudonymised form and add ``n_replaced``.

    Covers e-mail addresses, card numbers, phone and social security numbers, IP addresses,
    dates from 1900 to 2099, and access keys.  Other text stays as it is; null stays null.
    """
    secret_key = blake2b(key.encode(), digest_size=32).digest()

    def work(texts: pa.Array) -> list[list]:
        return [*map(list, zip(*(replace(t, secret_key, back) for t in texts.to_pylist())))] or [[], []]

    name = next(f.name for f in docs.schema if f.name.lower() == "text")
    fields = StructType([StructField(name, StringType()), StructField("n_replaced", IntegerType())])
    return with_text_columns(docs, fields, lambda: work, column=name)
