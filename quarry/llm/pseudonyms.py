"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Numbers are validated by their own rules (check digits, ranges, calendar), then
a keyed Feistel permutation maps each to another valid value of the same
format.  Equal values get equal pseudonyms in every document, so records stay
linked; without the key they can't be led back.  Lengths don't change.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache, lru_cache
from hashlib import blake2b
from secrets import token_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm import flat
from quarry.sources import tables

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73049
#: Spark setting that holds the key of the table-level job.
KEY_SETTING = "spark.quarry.pseudonym.key"

FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8})"
    r"|(?P<iban>(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))"
    r"|(?P<iso>(?<![\w-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-]))"
    r"|(?P<day>(?<![\w/.])[0-9]{2}([/.])[0-9]{2}\6[0-9]{4}(?!\w))"
    r"|(?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|[ ][0-9]))"
    r"|(?P<card>(?<!\w)[0-9](?:[ -]?[0-9]){12,18}(?!\w))"
)
#: Numbers written in groups, which short numbers or capital words beside them can seem to belong to.
GROUPED = {
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]){12,18}"),
}
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
ALPHABET_OF = {c: a for a in ALPHABETS for c in a}


def permute(x: int, size: int, key: bytes, use: str, valid: Callable[[int], bool] = lambda x: True) -> int:
    """Another number below size, by a Feistel network that is run again until its result is in range and valid."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        a, b = x >> half, x & mask
        for r in range(ROUNDS):
            mixed = blake2b(b.to_bytes(width, "big"), key=key, digest_size=min(64, width), person=f"{use}{r}".encode()[:16]).digest()
            a, b = b, a ^ int.from_bytes(mixed, "big") & mask
        x = a << half | b
        if x < size and valid(x):
            return x


def _permute_characters(text: str, key: bytes, use: str) -> str:
    """Permute a string among those with a digit, a small or a capital letter in the same places."""
    value, size = 0, 1
    for c in text:
        if a := ALPHABET_OF.get(c):
            value, size = value * len(a) + a.index(c), size * len(a)
    value, out = permute(value, size, key, use), []
    for c in reversed(text):
        if a := ALPHABET_OF.get(c):
            value, place = divmod(value, len(a))
            c = a[place]
        out.append(c)
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """The shape with its digits and letters replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isalnum() else c for c in shape)


def luhn_digit(payload: str) -> str:
    """The check digit that a card number with this beginning ends in."""
    total = 0
    for i, c in enumerate(reversed(payload)):
        twice = int(c) * (2 - i % 2)
        total += twice - 9 * (twice > 9)
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or not int(digits):
        return None
    payload = _permute_characters(digits[:-1], key, "card")
    return _refill(text, payload + luhn_digit(payload))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    rest = lambda body, check: int("".join(str(int(c, 36)) for c in body + plain[:2] + check)) % 97
    if rest(plain[4:], plain[2:4]) != 1:
        return None
    body = _permute_characters(plain[4:], key, "iban")
    return _refill(text, plain[:2] + f"{98 - rest(body, '00'):02d}" + body)


def _ip(text: str, key: bytes) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    ranges = [((0, 10), (10, 90), (100, 156))[len(p) - 1] for p in parts]
    value, size = 0, 1
    for p, (low, n) in zip(parts, ranges):
        value, size = value * n + int(p) - low, size * n
    value, out = permute(value, size, key, "ip"), []
    for low, n in reversed(ranges):
        value, place = divmod(value, n)
        out.append(str(low + place))
    return ".".join(reversed(out))


def _days(year: str, month: str, day: str) -> int | None:
    try:
        days = (date(int(year), int(month), int(day)) - FIRST_DAY).days
    except ValueError:
        return None
    return days if 0 <= days < DAYS else None


def _other_day(days: int, key: bytes) -> date:
    """The pseudonym of a day, the same in every form of writing.

    Days past the 12th stay past it, as only those can be told in a date that
    begins with its month.
    """
    late = lambda x: (FIRST_DAY + timedelta(x)).day > 12
    return FIRST_DAY + timedelta(permute(days, DAYS, key, "date", lambda x: late(x) == late(days)))


def _iso(text: str, key: bytes) -> str | None:
    days = _days(*text.split("-"))
    return None if days is None else _other_day(days, key).isoformat()


def _day(text: str, key: bytes) -> str | None:
    first, second, year, mark = text[:2], text[3:5], text[6:], text[2]
    if (days := _days(year, second, first)) is not None:
        return _other_day(days, key).strftime(f"%d{mark}%m{mark}%Y")
    days = _days(year, first, second)
    return None if days is None else _other_day(days, key).strftime(f"%m{mark}%d{mark}%Y")


def _ssn(text: str, key: bytes) -> str | None:
    valid = lambda x: 0 < x // 10**6 < 900 and x // 10**6 != 666 and x // 10**4 % 100 > 0 and x % 10**4 > 0
    x = int(text.replace("-", ""))
    return _refill(text, f"{permute(x, 10**9, key, 'ssn', valid):09d}") if valid(x) else None


def _phone(text: str, key: bytes) -> str | None:
    code = re.match(r"\+[0-9]{1,3}(?=[^0-9])|", text)[0]
    digits = sum(map(str.isdigit, text))
    return code + _permute_characters(text[len(code) :], key, "phone") if 9 <= digits <= 15 else None


def _email(text: str, key: bytes) -> str | None:
    name, _, host = text.partition("@")
    return f"{_permute_characters(name, key, 'email')}@{host}"


KINDS = {"email": _email, "iban": _iban, "ip": _ip, "iso": _iso, "day": _day, "ssn": _ssn, "phone": _phone, "card": _card}


def _replace(kind: str, value: str, key: bytes) -> tuple[int, int, str] | None:
    """Where the valid number in a match begins and ends, and its pseudonym.

    Whole groups beside it may be left out.  As a number beside a card can make
    a longer valid one with it, the usual 16 digits are tried first.
    """
    spans = [(0, len(value))]
    if kind in GROUPED:
        gaps = [m.start() for m in re.finditer("[ -]", value)]
        spans = [(begin, end) for begin in [0, *(gap + 1 for gap in gaps)] for end in [len(value), *reversed(gaps)] if GROUPED[kind].fullmatch(value[begin:end])]
        if kind == "card":
            spans.sort(key=lambda span: sum(map(str.isdigit, value[slice(*span)])) != 16)
    for begin, end in spans:
        if (new := KINDS[kind](value[begin:end], key)) is not None:
            return begin, end, new
    return None


def pseudonymiser(key: bytes) -> Callable[[str], tuple[str, int]]:
    """A function from a text to the text with pseudonyms, and how many there are."""

    @lru_cache(100_000)
    def of(kind: str, value: str) -> tuple[int, int, str] | None:
        return _replace(kind, value, key)

    def run(text: str) -> tuple[str, int]:
        if not ANY.search(text):
            return text, 0
        out, done, at, run_end = [], 0, 0, 0
        while match := FOUND.search(text, at):
            kind = match.lastgroup
            # Groups of a long number that is no card aren't phone numbers.
            replaced = None if kind == "phone" and match.start() < run_end else of(kind, match[0])
            if not replaced:
                # Another value may begin with any later group of what was found.
                gap = re.search(r"\W", match[0])
                at = match.start() + gap.end() if gap else match.end()
                run_end = match.end() if kind == "card" else run_end
            else:
                begin, end, new = replaced
                out += text[done : match.start() + begin], new
                done = at = match.start() + end
        return "".join([*out, text[done:]]), len(out) // 2

    return run


#: What every personal value contains; a text without it is left at once.
ANY = re.compile("[0-9@]")


def pseudonymise(docs: DataFrame, key: bytes, count_column: str | None = None) -> DataFrame:
    """The documents with pseudonyms in their texts, every row and column kept.

    Values that fail their check (a wrong check digit, a 31 February) stay as
    they are, and so do null and empty texts.  Very long texts are read whole,
    and repeated rows get the same pseudonyms.  With `count_column`, a column of
    that name at the end holds the number of values replaced.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("the key has 1 to 64 bytes")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pseudonymiser(key)
        for batch in flat.chunks(batches):
            done = [(None, 0) if x is None else of(x) for x in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([x for x, _ in done], pa.string())
            names = batch.schema.names
            if count_column:
                columns, names = [*columns, pa.array([n for _, n in done], pa.int64())], [*names, count_column]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = type(docs.schema)(list(docs.schema.fields))
    return docs.mapInArrow(run, schema.add(count_column, "long") if count_column else schema)


def session_key(spark: SparkSession) -> bytes:
    """The key that the session's settings hold.  Without one it is drawn at random, so values stay linked until the program ends."""
    key = spark.conf.get(KEY_SETTING, None)
    return key.encode() if key else _random_key()


@cache
def _random_key() -> bytes:
    return token_bytes(32)


def documents_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many it has."""
    docs = tables.load(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark), "n_replaced")
