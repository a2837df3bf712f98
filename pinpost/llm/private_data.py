"""Replacing personal data in texts with surrogates.

Found are e-mail addresses, phone numbers with and without a country, network
addresses, payment card and bank account numbers, social security numbers, secrets and
names after a title, these also where the same text has them without one.
Each is replaced by a made-up value of the same type and format: digits stay
digits, vowels stay vowels of the same script, punctuation and capitals stay in
place, valid card and account numbers stay valid, countries stay.  Listed first names get
another of their gender, others keep their last letter, which mostly tells it.

A surrogate comes from a keyed permutation of all values with one format.  So the
same value gets the same surrogate in every document, different values get
different ones, and no table of values has to be built or joined.  Candidates that
collide with the value itself or are no valid value of the type are skipped by
following the permutation further, which keeps it one to one.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pinpost.llm.batches import append_columns, read_table

# For trying things out; whoever knows the key can turn surrogates back.
SAMPLE_KEY = "set a secret of your own"

# Sets of characters that replace each other; other letters have the ones near them in their script.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûü", "çñßðþ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
             "".join(map(chr, range(0x4E00, 0xA000))), "".join(map(chr, range(0xAC00, 0xD7A4)))]
HEX = "0123456789abcdef"
# Formats with more values than this aren't numbered; their letters are permuted directly.
MOST_NUMBERED = 1 << 256
# Longer values are rare and not worth remembering.
LONGEST_CACHED = 500
# First names common in English, French, German and Spanish.
FEMALE = {"latin": ("anna maria laura julia emma clara elena sofia nina ida marta alice mary linda susan karen sarah lisa nancy betty "
                    "helen emily rachel hannah grace jane kate sophie camille chloe manon ines louise charlotte juliette monika sabine "
                    "petra ursula heike katrin birgit carmen lucia isabel pilar rosa teresa paula cristina beatriz").split(),
          "cyrillic": "анна мария елена ольга ирина нина вера софия".split()}
MALE = {"latin": ("paul peter john marco felix hugo leon oscar simon victor martin david james robert michael william thomas charles "
                  "george edward henry jack daniel mark steven pierre jean michel nicolas julien antoine louis mathieu hans klaus jürgen "
                  "wolfgang stefan andreas markus uwe dieter jose juan carlos luis miguel pedro javier pablo diego manuel").split(),
        "cyrillic": "иван павел петр антон олег игорь борис виктор".split()}
_TITLES = (r"Mrs|Ms|Miss|Frau|Mme|Madame|Mlle|Sra|Señora|Srta|Госпожа|г-жа"
           r"|Mr|Mister|Herr|Monsieur|Sr|Señor|Господин|г-н|Dr|Prof")
_WORD = r"[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+"
_NAME = rf"(?!(?:{_TITLES})(?!\w)){_WORD}(?:-[^\W\d_]+)?"

_EMAIL = re.compile(r"(?<![\w.+-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")
_NUMBER = re.compile(  # the look-ahead only makes it fast
    r"(?=[\d+(])(?<![\w.])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))"
    r"|(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{4}(?:\3\d{1,3})?|3[47]\d\d([ -]?)\d{6}\4\d{5})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    # Within France, Germany and Britain, and Spain.
    r"|(?:0[1-9](?P<gap>[ .-])\d\d(?:(?P=gap)\d\d){3}|0[67]\d{8}|0[1-9]\d{1,3}[ /-]\d{5,8}|0[1-9]\d{1,3} \d{3,4} \d{3,4}|01[5-7]\d{8,9}"
    r"|[67]\d\d(?: \d\d){3}|[6-9]\d\d \d{3} \d{3})(?![ -]\d)))(?!\w|\.\d)")
# Calling codes of two digits; 1 and 7 stand alone, and all others have three.
_CALLING_CODES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 "
                           "92 93 94 95 98".split())
_HARDWARE = re.compile(r"(?<![\w:-])(?:[0-9a-f]{2}([:-]))(?:[0-9a-f]{2}\1){4}[0-9a-f]{2}(?![\w:-])", re.I)
_IPV6 = re.compile(r"(?<![\w:.])(?=[0-9a-f:]*\d)(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){2,6}(?::[0-9a-f]{1,4}){1,5})(?![\w:])", re.I)
# Secrets that show by their own form, and how these begin.
_FORMS = re.compile(r"(?<!\w)(?:AKIA[A-Z0-9]{12,}|gh[pousr]_\w{20,}|xox[abprs]-[\w-]{10,}|[sr]k_(?:live|test)_\w{10,}|eyJ[\w-]+\.[\w-]+\.[\w-]+)")
_FORM = re.compile(r"AKIA|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|eyJ")
_BEARER = re.compile(r"(?<!\w)Bearer\s+([\w.~+/-]{16,}=*)")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+)-----END")
_URL_PASSWORD = re.compile(r"://[^\s:/@]+:([^\s/@]+)@")
_IBAN = re.compile(r"(?=[A-Z])(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_SECRET = re.compile(r"[=:]\s*[\"']?([\w+/.-]{8,}={0,2})")
_SECRET_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|key)\W{0,3}$", re.I)
_TITLE = re.compile(_TITLES)
_TITLED = re.compile(rf"(?<!\w)(?:{_TITLES})\.? ({_NAME})(?: ({_NAME}))?(?!\w)")
_CAPITALIZED = re.compile(rf"(?<!\w){_WORD}(?!\w)")


@functools.cache
def _alphabet(char: str) -> str:
    """The characters that can replace ``char``, itself among them, or none."""
    listed = next((a for a in ALPHABETS if char in a), "")
    if listed or not char.isalnum() or char != char.lower():
        return listed
    kind = lambda c: (unicodedata.category(c), unicodedata.name(c, "").split(" ")[0])
    start = ord(char) & ~127
    return "".join(c for c in map(chr, range(start, start + 128)) if c.isalnum() and kind(c) == kind(char)
                   and c == c.lower() and not any(c in a for a in ALPHABETS))


def _round(half: int, n: int, bits: int, key: bytes) -> int:
    data = half.to_bytes(16, "big") + bytes([n, bits & 255])
    return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=16).digest(), "big") & ((1 << bits) - 1)


def _next(value: int, bits: int, key: bytes) -> int:
    """The successor of ``value`` on one keyed cycle through all numbers of 2 * bits bits."""
    mask = (1 << bits) - 1
    a, b = value >> bits, value & mask
    for n in range(4):
        a, b = b, a ^ _round(b, n, bits, key)
    value = ((a << bits | b) + 1) & ((1 << 2 * bits) - 1)
    a, b = value >> bits, value & mask
    for n in reversed(range(4)):
        a, b = b ^ _round(a, n, bits, key), a
    return a << bits | b


def _shift(letters: list[str], sets: list[str], key: bytes) -> list[str]:
    """Other letters of the same sets, one to one, in time proportional to their
    number: each half in turn moves by steps drawn from the other."""
    half = len(letters) // 2
    ends = [(letters[:half], sets[:half]), (letters[half:], sets[half:])]
    for n in range(4):
        (own, own_sets), (other, _) = ends[n % 2], ends[1 - n % 2]
        steps = hashlib.shake_256(key + bytes([n]) + "".join(other).encode()).digest(8 * len(own))
        ends[n % 2] = [s[(s.index(c) + int.from_bytes(steps[8 * i:8 * i + 8], "big")) % len(s)]
                       for i, (c, s) in enumerate(zip(own, own_sets))], own_sets
    return ends[0][0] + ends[1][0]


def permute(value: str, kind: str, key: bytes, valid: Callable[[str], bool] = lambda _: True,
            alphabets: list[str] | None = None) -> str:
    """Another string of the same format, one to one.  ``valid`` must hold for
    ``value`` and holds for the result.  A string without a replaceable character,
    or without another valid one, stays as it is."""
    sets = [next((a for a in alphabets if c in a), "") if alphabets else _alphabet(c) for c in value]
    # Values of one format share a permutation, and each format has its own.
    shape = "".join(chr(len(s) + 32) if s else c for c, s in zip(value, sets))
    own_key = hashlib.blake2b(f"{kind}|{shape}".encode(), key=key).digest()
    at, total = 0, 1
    for letter, letters in zip(value, sets):
        if letters:
            at = at * len(letters) + letters.index(letter)
            total *= len(letters)
        if total > MOST_NUMBERED:
            return _permute_long(value, sets, own_key, valid)
    if total == 1:
        return value
    size = max(1, -(-(total - 1).bit_length() // 2))
    while True:
        at = _next(at, size, own_key)
        if at >= total:
            continue
        rest, out = at, []
        for letter, letters in zip(reversed(value), reversed(sets)):
            if letters:
                rest, digit = divmod(rest, len(letters))
                letter = letters[digit]
            out.append(letter)
        found = "".join(reversed(out))
        if found == value or valid(found):
            return found


def _permute_long(value: str, sets: list[str], key: bytes, valid: Callable[[str], bool]) -> str:
    letters, used = [c for c, s in zip(value, sets) if s], [s for s in sets if s]
    while True:
        letters = _shift(letters, used, key)
        left = iter(letters)
        found = "".join(next(left) if s else c for c, s in zip(value, sets))
        if found == value or valid(found):
            return found


def _like(found: str, model: str) -> str:
    """``found`` with capitals where ``model`` has them."""
    return "".join(f.upper() if m != m.lower() and len(f.upper()) == 1 else f for f, m in zip(found, model))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _iban_remainder(plain: str) -> int:
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def iban_is_valid(value: str) -> bool:
    """Whether an account number's check digits are right."""
    return _iban_remainder(value.replace(" ", "")) == 1


def _digits_into(value: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in value)


@functools.lru_cache(maxsize=50_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one found value."""
    low = value.lower()
    if kind == "email":
        name, _, domain = low.partition("@")
        domain, _, top = domain.rpartition(".")
        return _like(f"{permute(name, kind, key)}@{permute(domain, 'domain', key)}.{top}", value)
    if kind == "ip":
        number = "".join(f"{int(p):02x}" for p in value.split("."))
        # Not this network, loopback, private or multicast, unless the address itself is.
        usual = lambda h: 0 < int(h[:2], 16) < 224 and h[:2] not in ("0a", "7f")
        found = permute(number, kind, key, usual if usual(number) else lambda h: not usual(h), [HEX])
        return ".".join(str(int(found[i:i + 2], 16)) for i in range(0, 8, 2))
    if kind in ("card", "ssn", "phone"):
        digits = re.sub(r"\D", "", value)
        if kind == "card":
            right = luhn(digits)
            return _digits_into(value, permute(digits, kind, key, lambda d: luhn(d) == right))
        # A phone number is the same with its country as with a 0 instead.  The digit that follows tells
        # a mobile number from others.
        kept = 0
        if kind == "phone":
            kept = (1 if digits[0] in "17" else 2 if digits[:2] in _CALLING_CODES else 3) if value[0] == "+" else int(digits[0] == "0")
            kept += 1
        return _digits_into(value, digits[:kept] + permute(digits[kept:], kind, key))
    if kind == "iban":
        plain = value.replace(" ", "")
        own = permute(plain[4:].lower(), kind, key).upper()
        check = f"{98 - _iban_remainder(plain[:2] + '00' + own):02}" if iban_is_valid(value) else plain[2:4]
        left = iter(plain[:2] + check + own)
        return "".join(c if c == " " else next(left) for c in value)
    if kind == "network address" or kind == "secret" and not set(low) - set(HEX):
        return _like(permute(low, kind, key, alphabets=[HEX]), value)
    if kind == "secret" and (form := _FORM.match(value)):
        return form[0] + _like(permute(low[form.end():], kind, key), value[form.end():])
    if kind in ("first name", "surname"):
        return "-".join(_other_name(part, key) for part in value.split("-"))
    return _like(permute(low, kind, key), value)


def _other_name(name: str, key: bytes) -> str:
    """Another name from the lists if the name is listed, else a made-up one that is
    not.  Title and place don't matter: Mrs Kate Hill, Dr Kate Hill and Ms Kate are
    the same Kate."""
    low = name.lower()
    for names in [*FEMALE.values(), *MALE.values()]:
        if low in names:
            order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
            found = order[(order.index(low) + 1) % len(order)]
            return found.upper() if name.isupper() else found.capitalize()
    listed = {n for names in [*FEMALE.values(), *MALE.values()] for n in names}
    if len(low) < 3:
        return _like(permute(low, "name", key, lambda n: n not in listed), name)
    return _like(permute(low[:-1], f"name-{low[-1]}", key, lambda n: n + low[-1] not in listed) + low[-1], name)


def find_private(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every personal value, in order and apart."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    found += [(*m.span(), m.lastgroup if m.lastgroup else "card") for m in _NUMBER.finditer(text)]
    found += [(*m.span(), "iban") for m in _IBAN.finditer(text)]
    found += [(*m.span(), "secret") for m in _FORMS.finditer(text)]
    found += [(*m.span(), "network address") for m in _HARDWARE.finditer(text)]
    if "::" in text or text.count(":") > 6:
        found += [(*m.span(), "network address") for m in _IPV6.finditer(text)]
    for sign, form in (("Bearer", _BEARER), ("-----BEGIN", _KEY_BLOCK), ("://", _URL_PASSWORD)):
        if sign in text:
            found += [(*m.span(1), "secret") for m in form.finditer(text)]
    if "=" in text or ":" in text:
        found += [(*m.span(1), "secret") for m in _SECRET.finditer(text)
                  if _SECRET_NAME.search(text, max(0, m.start() - 12), m.start())]
    named: dict[str, str] = {}
    for m in _TITLED.finditer(text) if _TITLE.search(text) else ():
        for group, kind in ((1, "first name"), (2, "surname")) if m[2] else ((1, "surname"),):
            found.append((*m.span(group), kind))
            named |= {part.lower(): kind for part in m[group].split("-")}
    if named:  # in lower case they are taken for usual words, as in "a white hill"
        found += [(*m.span(), named[m[0].lower()]) for m in _CAPITALIZED.finditer(text) if m[0].lower() in named]
    apart, end = [], 0
    for start, stop, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= end:
            apart.append((start, stop, kind))
            end = stop
    return apart


def replace_private(text: str, key: bytes) -> tuple[str, list[tuple[int, int, str]]]:
    """``text`` with surrogates, and their starts, ends and kinds in it."""
    out, at, size, spans = [], 0, 0, []
    for start, end, kind in find_private(text):
        new = (surrogate if end - start <= LONGEST_CACHED else surrogate.__wrapped__)(kind, text[start:end], key)
        if new == text[start:end]:  # nothing in it can be replaced, as in a row of dots for a password
            continue
        size += start - at
        out += [text[at:start], new]
        spans.append((size, size + len(new), kind))
        size += len(new)
        at = end
    return ("".join([*out, text[at:]]) if spans else text), spans


def replace_private_data(docs: DataFrame, key: str, report: bool = True) -> DataFrame:
    """``docs`` with surrogates in its whole ``text`` and a new column ``replaced``,
    an array of their (start, end, kind), which takes the place of one of that name.  ``key`` decides the surrogates; keep it
    secret.  Texts without personal data are unchanged; a null text becomes empty.
    Other columns and the order of columns stay, except that ``text`` moves last.  Without
    ``report`` there is no new column, and one named ``replaced`` stays as it was."""
    span = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])
    own_key = hashlib.blake2b(key.encode()).digest()

    def run(texts: list[str]) -> list[list]:
        found = [replace_private(t, own_key) for t in texts]
        return [[t for t, _ in found]] if not report else [[t for t, _ in found], [[dict(zip(("start", "end", "kind"), s)) for s in spans] for _, spans in found]]

    fields = [StructField("text", StringType()), StructField("replaced", ArrayType(span))]
    return append_columns(docs, "text", fields if report else fields[:1], run)


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_private_data(docs, key).select("doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced")
