"""Replaces personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is found by its pattern and its check (check digits, ranges,
calendar), turned into a number below the count of values its format allows,
and moved by a keyed Feistel permutation. The result is again a valid value of
that format. Equal values get equal pseudonyms in every document, so records
stay linked, and without the key nobody can turn them back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date, timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from settlekit.llm.arrow import map_text

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

# In order of precedence where two could begin at the same place.
_PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=api_key)|(?<=apikey))\s*[=:]\s*[\"']?"
              r"[A-Za-z0-9+/_-]{16,}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "national phone": r"(?<![\w+(.-])(?:\([2-9]\d\d\) ?[2-9]\d\d-|[2-9]\d\d-[2-9]\d\d-|[2-9]\d\d\.[2-9]\d\d\.)\d{4}(?![\w-]|\.\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-]|\.\d)",
}
_FIND = re.compile("|".join(f"(?P<{kind.replace(' ', '_')}>{p})" for kind, p in _PATTERNS.items()), re.ASCII)
# Characters of an account number, by country.
_IBAN_SIZES = {x[:2]: int(x[2:]) for x in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}
# Least and greatest number of digits behind the country code, without a leading zero.
_PHONE_SIZES = {
    "1": (10, 10), "7": (10, 10), "27": (9, 9), "30": (10, 10), "31": (9, 9), "32": (8, 9), "33": (9, 9), "34": (9, 9),
    "36": (8, 9), "39": (7, 10), "40": (9, 9), "41": (9, 9), "43": (7, 11), "44": (9, 10), "45": (8, 8), "46": (7, 9),
    "47": (8, 8), "48": (9, 9), "49": (7, 11), "52": (10, 10), "54": (10, 11), "55": (10, 11), "56": (9, 9),
    "61": (9, 9), "65": (8, 8), "81": (9, 10), "82": (8, 10), "86": (10, 11), "90": (10, 10), "91": (10, 10),
    "351": (9, 9), "353": (7, 9), "380": (9, 9), "420": (9, 9), "421": (9, 9)}
# Country codes of one and two digits; all others have three.
_SHORT_CODES = set("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 "
                   "84 86 90 91 92 93 94 95 98".split())
# Usual number of digits of cards that begin so.
_CARD_SIZES = ((re.compile("4|5[1-5]|2[2-7]|35|6011|65"), 16), (re.compile("3[47]"), 15), (re.compile("3[068]"), 14))
_RUN = re.compile(r"\W*\w+", re.ASCII)
# Every pattern needs one of these; most texts have none and are left at once.
_SIGNS = bytes(set(range(256)) - set(b"0123456789@=:"))


class Permutation:
    """Keyed one-to-one mapping of the integers below any size."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask, width = (1 << half) - 1, (half + 7) // 8
        while True:  # values moved out of range move on until they are back in it
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                digest = hashlib.blake2b(b"%d|%s|%d|" % (size, kind.encode(), i) + right.to_bytes(width, "big"),
                                         key=self._key, digest_size=min(64, width + 8)).digest()
                left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
            value = left << half | right
            if value < size:
                return value


def luhn_valid(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _fill(pattern: str, digits: str) -> str:
    """The pattern with its digits replaced in order."""
    new = iter(digits)
    return re.sub("[0-9]", lambda _: next(new), pattern)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _card(text: str, move: Permutation) -> str | None:
    digits = _digits(text)
    if not luhn_valid(digits) or len(set(digits)) == 1:
        return None
    body = f"{move(int(digits[:-1]), 10 ** (len(digits) - 1), 'card'):0{len(digits) - 1}d}"
    return _fill(text, body + next(c for c in "0123456789" if luhn_valid(body + c)))


def _iban(text: str, move: Permutation) -> str | None:
    plain = text.replace(" ", "")
    rest = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if not 15 <= len(plain) <= 34 or rest(plain) != 1:
        return None
    digits = _digits(plain[4:])
    moved = f"{move(int(digits or 0), 10 ** len(digits), 'iban'):0{len(digits)}d}" if digits else ""
    body = plain[:2] + "00" + _fill(plain[4:], moved)
    return _fill(text, f"{98 - rest(body):02d}{moved}")


def _country(digits: str) -> str:
    """The country code that a number begins with, however it is grouped."""
    return next((digits[:n] for n in (1, 2) if digits[:n] in _SHORT_CODES), digits[:3])


def _phone(text: str, move: Permutation) -> str | None:
    """Moves what follows the country code; a number without one, in North American form, is that of code 1."""
    digits = _digits(text)
    country = _country(digits) if text.startswith("+") else ""
    number, kind = digits[len(country):], f"phone+{country or 1}"
    full = lambda n: len(n) == 10 and n[0] > "1" and n[3] > "1"
    new = f"{move(int(number), 10 ** len(number), kind):0{len(number)}d}"
    while kind == "phone+1" and full(number) and not full(new):
        new = f"{move(int(new), 10 ** len(new), kind):010d}"
    return _fill(text, country + new)


def _ssn(text: str, move: Permutation) -> str | None:
    valid = lambda v: v // 10**6 not in (0, 666) and v // 10**6 < 900 and v // 10**4 % 100 and v % 10**4
    value = int(_digits(text))
    if not valid(value):
        return None
    value = move(value, 10**9, "ssn")
    while not valid(value):
        value = move(value, 10**9, "ssn")
    return _fill(text, f"{value:09d}")


def _ip(text: str, move: Permutation) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))


def _date(text: str, move: Permutation) -> str | None:
    iso, mark = text[4] == "-", text[2]
    numbers = [int(p) for p in re.split(r"[-./]", text)]
    if iso:
        year, month, day = numbers
    elif mark == "/" and numbers[0] <= 12:
        month, day, year = numbers
    else:
        day, month, year = numbers
    try:
        value = date(year, month, day)
    except ValueError:
        return None
    if not _FIRST_DAY <= value <= _LAST_DAY:
        return None
    new = _FIRST_DAY + timedelta(move((value - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"))
    if iso:
        return new.isoformat()
    month_first = mark == "/" and (numbers[0] <= 12)
    return new.strftime(f"%m{mark}%d{mark}%Y" if month_first else f"%d{mark}%m{mark}%Y")


def _letters(text: str, move: Permutation, kind: str) -> str:
    """Moves letters and digits of a text within their kind; case stays where it was."""
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
    value, size = 0, 1
    for c, n in zip(text.lower(), sizes):
        value = value * n + (0 if n == 1 else int(c) if n == 10 else ord(c) - 97)
        size *= n
    value, out = move(value, size, kind), []
    for c, n in zip(reversed(text), reversed(sizes)):
        value, part = divmod(value, n)
        new = c if n == 1 else str(part) if n == 10 else chr(97 + part)
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out))


def _email(text: str, move: Permutation) -> str:
    start, end = text.rsplit(".", 1)
    return f"{_letters(start, move, 'email')}.{end}"


def _secret(text: str, move: Permutation) -> str:
    value = re.search(r"[A-Za-z0-9+/_-]+$", text)[0]
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        new = f"{move(int(value, 16), 16 ** len(value), 'hex'):0{len(value)}x}"
        new = new.upper() if value.upper() == value else new
    else:
        new = _letters(value, move, "secret")
    return text[:-len(value)] + new


_CHANGE: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "phone": _phone, "national phone": _phone, "date": _date, "ssn": _ssn, "ip": _ip,
    "card": _card}


def _ends(kind: str, text: str) -> list[int]:
    """Where the value that a match begins with may end, in the order to try.

    Numbers written in groups also match with a short number or capital word
    behind them. Phone numbers have no check digit: the longest that their
    country allows counts, so where lengths vary, a short number can stay in.
    """
    if kind not in ("iban", "phone", "card"):
        return [len(text)]
    ends = [len(text), *reversed([m.start() for m in re.finditer("[ .-]", text)])]
    if kind == "iban":
        size = _IBAN_SIZES.get(text[:2])
        return [e for e in ends if size in (None, e - text.count(" ", 0, e))]
    digits = _digits(text)
    if kind == "phone":
        code = _country(digits)
        least, most = _PHONE_SIZES.get(code, (8, 15))
        before = len(code) + digits.startswith("0", len(code))
        return [e for e in ends if least <= len(_digits(text[:e])) - before <= most][:1] or ends[:1]
    if ends[-1] != 4:  # the first group of a card number
        ends = [e for e in ends if e == len(text) or ends[-1] >= 13]
    usual = next((size for start, size in _CARD_SIZES if start.match(digits)), 0)
    sizes = {e: len(_digits(text[:e])) for e in ends}
    return sorted((e for e in ends if sizes[e] >= 13), key=lambda e: sizes[e] != usual)


def _change(kind: str, text: str, move: Permutation) -> tuple[int, str] | None:
    """The length of the valid value that a match begins with, and its pseudonym."""
    for end in _ends(kind, text):
        if (new := _CHANGE[kind](text[:end], move)) is not None:
            return end, new
    return None


def pseudonymise(text: str, move: Permutation) -> tuple[str, list[str]]:
    """The text with each personal value replaced, and the kinds of the values in order."""
    kinds, out, at = [], [], 0
    while found := _FIND.search(text, at):
        start, kind = found.start(), found.lastgroup.replace("_", " ")
        new = _change(kind, found[0], move)
        if new is None:
            # Not valid as this kind: another kind may match from here or further on.
            for other in list(_PATTERNS)[list(_PATTERNS).index(kind) + 1:]:
                again = _single(other).match(text, start)
                if again and (new := _change(other, again[0], move)) is not None:
                    kind = other
                    break
        # What is no valid value is passed by its first run only, as a valid one may begin behind it.
        end = start + new[0] if new is not None else _RUN.match(text, start).end()
        out += [text[at:start], text[start:end] if new is None else new[1]]
        if new is not None:
            kinds.append(kind.removeprefix("national "))
        at = end
    return "".join([*out, text[at:]]), kinds


@lru_cache(maxsize=None)
def _single(kind: str) -> re.Pattern:
    return re.compile(_PATTERNS[kind], re.ASCII)


def hide_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replaces personal values in each whole text; adds ``pii_kinds``, one entry per value.

    ``key`` is the secret of the permutation: the same key gives the same
    pseudonyms. Null texts stay null and texts without values stay as they are.
    """
    def make():
        move = Permutation(key.encode())

        def block(texts):
            done = [(t, []) if t is None or not t.translate(None, _SIGNS) else pseudonymise(t.decode(), move)
                    for t in texts]
            return {text: pa.array([d[0] for d in done], pa.string()),
                    "pii_kinds": pa.array([d[1] for d in done], pa.list_(pa.string()))}

        return block

    changed = map_text(docs, text, f"`{text}` string, pii_kinds array<string>", make)
    return changed.select(
        *[f"`{c}`" for c in docs.columns if c.lower() != "pii_kinds"], "pii_kinds")
