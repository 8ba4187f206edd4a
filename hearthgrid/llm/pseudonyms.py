"""Replace personal data by pseudonyms of the same format.

A keyed Feistel permutation maps each value to another one of its own format:
card numbers to valid card numbers, dates to dates. Equal values get equal
pseudonyms in all documents, whatever separators they are written with, and
whoever has the key can turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hearthgrid.llm.arrays import text_blocks

ROUNDS = 10
PIECE = 64
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Days of 1900 to 2099 up to the 12th of a month, and later ones: only the latter can be told when written month first.
DAYS = [[d for d in range(datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()) if (datetime.date.fromordinal(d).day > 12) == late] for late in (False, True)]
#: Country codes of phone numbers: those of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")

PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "secret": r"(?i:(?:token|password|passwd|secret|api_?key)[\"']? {0,3}[=:] {0,3})"
    r"(?:\"(?:\\.|[^\"\\]){8,}+(?=\")|'(?:\\.|[^'\\]){8,}+(?=')|[\"']?[^\s\"']{8,})",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "date": r"(?<![\d./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:19|20)\d\d)(?![\d/-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,}+(?!-)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d(-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",
}
#: All patterns need one of these characters, and none spans lines.
HINT = re.compile(r"[0-9@=:]")
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
PHONE = re.compile(f"(?P<phone>{PATTERNS['phone']})")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse."""
    b = int(size**0.5) + 1 if size < 1 << 100 else 1 << (size.bit_length() // 2)
    a = -(-size // b)

    def noise(k: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(b"%d %d %d" % (k, half, size), key=key, digest_size=max(16, b.bit_length() // 4)).digest()[:64], "big")

    while True:
        left, right = divmod(value, b)
        for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if k % 2:
                right = (right + sign * noise(k, left)) % b
            else:
                left = (left + sign * noise(k, right)) % a
        value = left * b + right
        if value < size:  # else go on: the permutation of the slightly larger square leads back below size
            return value


def permute_text(text: str, key: bytes, back: bool = False) -> str:
    """Digits become digits and letters letters of the same case; all else stays.

    Long texts are permuted piece by piece, each with a key that depends on the pseudonym before it.
    """
    if len(text) > PIECE:
        out = []
        for a in range(0, len(text), PIECE):
            piece = text[a : a + PIECE]
            out.append(permute_text(piece, key, back))
            key = hashlib.blake2b((piece if back else out[-1]).encode("utf-8", "surrogatepass"), key=key).digest()
        return "".join(out)
    places = [(i, chars, chars.index(c)) for i, c in enumerate(text) for chars in CLASSES if c in chars]
    size = value = 0
    for _, chars, digit in places:
        value, size = value * len(chars) + digit, (size or 1) * len(chars)
    if size < 2:
        return text
    value, out = permute(value, size, key, back), list(text)
    for i, chars, _ in reversed(places):
        value, digit = divmod(value, len(chars))
        out[i] = chars[digit]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits of a card number."""
    total = sum(sum(divmod(int(d) * (1 + (k % 2 == 0)), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def fill(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced in turn."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _date(found: str, key: bytes, back: bool) -> str | None:
    """Another day in the same layout; day before month unless only the reverse is a date. A day has one pseudonym in all layouts."""
    mark = found[4] if found[4] == "-" else found[2]
    layouts = ["%Y-%m-%d"] if mark == "-" else [f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"]
    for layout in layouts:
        try:
            day = datetime.datetime.strptime(found, layout).date()
        except ValueError:
            continue
        alike = DAYS[day.day > 12]
        return datetime.date.fromordinal(alike[permute(bisect_left(alike, day.toordinal()), len(alike), key, back)]).strftime(layout)
    return None


def _pseudonym(kind: str, found: str, key: bytes, back: bool) -> str | None:
    """The value's pseudonym; None if it isn't valid for its kind."""
    plain = re.sub(r"\W", "", found)
    if kind == "email":
        local, _, domain = found.rpartition("@")
        return f"{permute_text(local, key, back)}@{domain}"
    if kind == "key":
        return "AKIA" + permute_text(found[4:], key, back)
    if kind == "secret":
        name = re.match(r".*?[=:]\s*[\"']?", found, re.S)[0]
        return name + permute_text(found[len(name) :], key, back)
    if kind == "iban":
        if iban_digits(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = permute_text(plain[4:], key, back)
        return fill(found, plain[:2] + iban_digits(plain[:2], account) + account)
    if kind == "date":
        return _date(found, key, back)
    if kind == "address":
        parts = [int(p) for p in found.split(".")]
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, back).to_bytes(4))) if max(parts) < 256 else None
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        digits = permute_text(plain[:-1], key, back)
        return fill(found, digits + luhn_digit(digits))
    digits = re.sub(r"\D", "", found)
    country = COUNTRY.match(digits)[0] if found[0] == "+" else ""
    return fill(found, country + permute_text(digits[len(country) :], key, back))


@lru_cache(maxsize=1 << 16)
def pseudonym(kind: str, found: str, key: bytes, back: bool = False) -> str | None:
    return _pseudonym(kind, found, hashlib.blake2b(kind.encode(), key=key).digest(), back)


def _part(kind: str, found: str, a: int, b: int, others: list[tuple[int, int]], key: bytes, back: bool) -> str | None:
    """The pseudonym of ``found[a:b]`` if valid; with it, none of the ``others`` may become valid, or the way back would take them."""
    made = pseudonym(kind, found[a:b], key, back)
    while made is not None:
        whole = found[:a] + made + found[b:] if others else ""
        if all(pseudonym(kind, whole[c:d], key, back) is None for c, d in others):
            break
        made = pseudonym(kind, made, key, back)
    return made


def _ibans(found: str, key: bytes, back: bool) -> list[tuple[int, int, str]]:
    """The IBAN that ``found`` begins with; short words after it match its pattern too."""
    tried: list[tuple[int, int]] = []
    for end in reversed([m.end() for m in re.finditer(r"[A-Z0-9]+", found)]):
        if len(found[:end].replace(" ", "")) >= 12:
            if made := _part("iban", found, 0, end, tried, key, back):
                return [(0, end, made)]
            tried.append((0, end))
    return []


def _cards(found: str, key: bytes, back: bool) -> list[tuple[int, int, str]]:
    """Card numbers among groups of digits: all groups but the last have four digits or more, unless nothing else is there."""
    groups = [m.span() for m in re.finditer(r"\d+", found)]
    cards, tried, i = [], [], 0
    while i < len(groups):
        start, n, after = groups[i][0], 0, i + 1
        tried = [t for t in tried if t[1] > start]
        for k in range(i, len(groups)):
            a, end = groups[k]
            n += end - a
            if n > 19:
                break
            if n > 12:
                if made := _part("card", found, start, end, tried, key, back):
                    cards.append((start, end, made))
                    tried, after = [], k + 1
                    break
                tried.append((start, end))
            if end - a < 4:
                break
        i = after
    whole = (0, len(found))
    if not cards and sum(b - a for a, b in groups) < 20 and whole not in tried and (made := _part("card", found, *whole, tried, key, back)):
        cards.append((*whole, made))
    return cards


def replacer(key: bytes, back: bool = False) -> Callable[[str], tuple[str, int]]:
    """A function from a text to its pseudonymised form and the number of values replaced."""

    def replace(text: str) -> tuple[str, int]:
        n = 0

        def one(match: re.Match) -> str:
            nonlocal n
            kind, found = match.lastgroup, match[0]
            if kind in ("card", "iban"):
                parts = (_cards if kind == "card" else _ibans)(found, key, back)
                n += len(parts)
                other = ANY if parts else PHONE
                if not parts and (kind == "iban" or len(re.sub(r"\D", "", found)) < 20):
                    return found
                out, at = [], 0
                for a, b, made in [*parts, (len(found), len(found), "")]:
                    out += other.sub(one, found[at:a]), made
                    at = b
                return "".join(out)
            make = pseudonym if len(found) <= 256 else pseudonym.__wrapped__  # long values would fill the cache
            made = make(kind, found, key, back)
            n += made is not None
            return found if made is None else made

        if not HINT.search(text):
            return text, 0
        return "\n".join(ANY.sub(one, line) if HINT.search(line) else line for line in text.split("\n")), n

    return replace


def pseudonymise(documents: DataFrame, key: str, back: bool = False) -> DataFrame:
    """Documents with the personal data in ``text`` replaced, and ``n_replaced`` values counted.

    Covers e-mail addresses (the part before the @), phone, card and social
    security numbers, IBANs, IPv4 addresses, dates of 1900 to 2099, access keys
    and values named as tokens or passwords. Numbers with a wrong check digit and
    impossible dates stay. ``back`` turns pseudonyms into the original values.
    All other columns stay as they are; a null text stays null, with count 0. A
    column of the input called ``n_replaced`` is replaced.
    """
    documents = documents.drop("n_replaced")
    schema = T.StructType([*documents.schema.fields, T.StructField("n_replaced", T.LongType())])
    secret = hashlib.blake2b(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace, out = replacer(secret, back), to_arrow_schema(schema)
        for batch, _, _ in text_blocks(batches):
            made = [(None, 0) if t is None else replace(t) for t in batch.column("text").to_pylist()]
            new = {"text": [t for t, _ in made], "n_replaced": [n for _, n in made]}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type) for f in out], schema=out)

    return documents.mapInArrow(run, schema)
