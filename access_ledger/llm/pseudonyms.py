"""Format-preserving pseudonyms for personal data in texts.

A keyed Feistel network permutes each value among the values of its own format, so the
text keeps its shape and equal values stay linked across documents, but nobody without the
key can tell who is meant.  Only values that pass their format's own checks are replaced:
card numbers by their check digit, dates by the calendar, addresses by their ranges.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from functools import cache
from hashlib import blake2b
from secrets import token_hex
from string import ascii_lowercase, digits
from unicodedata import category

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.llm.words import over_texts

#: Session setting with the secret key.
KEY_CONF = "spark.accessledger.pseudonymKey"

_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099

#: What may be personal data; each alternative is named for the function that checks and replaces it.
_FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))"
    r"|(?P<date>(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w))"
    r"|(?P<phone2>(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w))"
    r"|(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))"
)

#: What a secret is called, with the sign between the name and its value.
_NAMED = r"(?i:token|secret|password|api[_-]?key)[\"']? ?[:=] ?"
#: A named secret of 16 characters or more; without quotes it needs a digit, as it could be a word.
_SECRET = re.compile(rf"({_NAMED})([\"'][A-Za-z0-9_-]{{16,}}(?=[\"'])|(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{{16,}})")

#: The only places where the slower pattern above is tried: neighbouring words with a digit or an @, and
#: the capital words after them, which account numbers may have as groups.
_PLACES = re.compile(r"(?<!\S)[^\s@\d]*+[@\d]\S*(?:\s(?:[^\s@\d]*+[@\d]|[A-Z]++(?!\w))\S*)*")
#: What every text with such data has, for a first look at whole columns.
_MAYBE = r"@|\p{Nd}\P{Nd}{0,2}\p{Nd}\P{Nd}{0,2}\p{Nd}\P{Nd}{0,2}\p{Nd}|[A-Z]{2}\p{Nd}{2} ?[A-Z]|" + _NAMED


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the whole numbers below ``size``.

    Eight Feistel rounds permute the smallest even number of bits that holds ``size``; a
    result outside is permuted again until it lies inside, which keeps it one to one.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, person = (1 << half) - 1, kind.encode()
    while True:
        left, right = value >> half, value & mask
        for turn in range(8):
            said = blake2b(right.to_bytes(half // 8 + 1), key=key, salt=bytes([turn]), person=person, digest_size=min(64, half // 8 + 9))
            left, right = right, left ^ (int.from_bytes(said.digest()) & mask)
        value = left << half | right
        if value < size:
            return value


def _in_place(text: str, key: bytes, kind: str) -> str:
    """Permute digits among digits and letters among letters of their script; case and all else stay."""
    plain = [c.lower() if c.isascii() else c for c in text]
    choices = [_alphabet(ord(c) >> 8, category(c), c.isascii()) if c.isalnum() else c for c in plain]
    value, size = 0, 1
    for c, choice in zip(plain, choices, strict=True):
        value, size = value * len(choice) + choice.index(c), size * len(choice)
    # The format is part of the permutation, so that values of another format give no hints.
    value, out = permute(value, size, key, kind) if size > 1 else 0, []
    for c, choice in zip(reversed(text), reversed(choices), strict=True):
        value, nth = divmod(value, len(choice))
        out.append(choice[nth].upper() if c.isascii() and c.isupper() else choice[nth])
    return "".join(reversed(out))


@cache
def _alphabet(page: int, kind: str, ascii_only: bool) -> str:
    """What may stand in for a character: ASCII digits or letters, else those of its kind among the 256 around it."""
    if ascii_only:
        return digits if kind == "Nd" else ascii_lowercase
    return "".join(c for c in map(chr, range(page << 8, page + 1 << 8)) if c.isalnum() and not c.isascii() and category(c) == kind)


def _check_digit(number: str) -> str:
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(number)))
    return str(-total % 10)


def _refill(text: str, symbols: str) -> str:
    """``text`` with its letters and digits replaced by ``symbols`` in turn."""
    rest = iter(symbols)
    return "".join(next(rest) if c.isalnum() else c for c in text)


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.partition("@")
    return f"{_in_place(name, key, 'email')}@{domain}"


def _address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    try:
        day = dt.datetime.strptime(text, form).date().toordinal() - _FIRST_DAY
    except ValueError:
        return None
    return dt.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key, "date")).strftime(form) if 0 <= day < _DAYS else None


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    return country + _in_place(text[len(country) :], key, "phone")


def _card(text: str, key: bytes) -> str | None:
    number = re.sub(r"\D", "", text)
    if _check_digit(number[:-1]) != number[-1] or len(set(number)) == 1:
        return None
    new = _in_place(number[:-1], key, "card")
    return _refill(text, new + _check_digit(new))


def _remainder(country: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country)) % 97


def _iban_end(text: str) -> int:
    """Where the account number that ``text`` begins with ends, as capital words or numbers may follow; 0 if there is none."""
    for end in [len(text), *(i for i in range(len(text) - 1, 0, -1) if text[i] == " ")]:
        plain = text[:end].replace(" ", "")
        if len(plain) >= 12 and _remainder(plain[:4], plain[4:]) == 1:
            return end
    return 0


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    account = _in_place(plain[4:], key, "iban")
    return _refill(text, f"{plain[:2]}{98 - _remainder(plain[:2] + '00', account):02d}{account}")


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email,
    "address": _address,
    "date": _date,
    "phone": _phone,
    "phone2": _phone,
    "social": lambda text, key: _in_place(text, key, "social"),
    "iban": _iban,
    "card": _card,
}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with every validated value replaced, and how many there were."""
    text, count = _SECRET.subn(lambda found: found[1] + _in_place(found[2], key, "secret"), text)
    parts, at = [], 0
    for place in _PLACES.finditer(text):
        start = place.start()
        while found := _FOUND.search(text, start, place.end()):
            begin, start = found.span()
            if found.lastgroup == "iban" and not (size := _iban_end(found[0])):
                start = begin + 4  # other data may follow what only looked like a country and its check digits
                continue
            if found.lastgroup == "iban":
                start = begin + size
            new = _REPLACE[found.lastgroup](text[begin:start], key)
            if new is not None:
                parts += text[at:begin], new
                at, count = start, count + 1
    return "".join([*parts, text[at:]]), count


def pseudonymise_texts(docs: DataFrame, key: str, number: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and the number of replaced values in the column ``number``.

    Null and empty texts stay as they are; all other columns pass through unchanged, one
    with the name ``number`` excepted.
    """
    docs = docs.drop(number)
    secret, at = blake2b(key.encode()).digest(), docs.columns.index("text")

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(at)
        maybe = pc.fill_null(pc.match_substring_regex(texts, _MAYBE), False)
        new, counts = texts.to_pylist(), [0] * len(texts)
        for i in pc.indices_nonzero(maybe).to_pylist():
            new[i], counts[i] = pseudonymise(new[i], secret)
        batch = batch.set_column(at, batch.schema.field(at), pa.array(new, texts.type))
        return batch.append_column(number, pa.array(counts, pa.int32()))

    return docs.mapInArrow(over_texts(each), docs.select("*", F.lit(0).alias(number)).schema)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key, or else a new random one.

    Equal values are linked wherever the same key is used, so only a key that is set links
    the results of several runs.
    """
    return spark.conf.get(KEY_CONF, None) or token_hex(32)


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with their personal data replaced: ``doc_id``, ``text``, ``n_replaced``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pseudonymise_texts(docs, pseudonym_key(spark))
