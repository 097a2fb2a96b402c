"""Personal data replaced by surrogates.

Addresses, phone and card numbers are found by pattern, names by a title or a usual given name before
them; a name found once is also replaced where the document mentions it without these. A surrogate is
a keyed permutation of the entity's own characters: digits give digits, letters letters of the same
script and case, so type and format stay, and given names are exchanged for names of the same gender
and script. No entity is its own surrogate, and one entity has one surrogate everywhere. Permutations
keep different entities apart; a pass over the whole corpus checks it, and draws again with another key
should two ever meet. Whoever has the key can undo the replacement, so keep it secret or don't keep it.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import secrets
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import column
from tablesmith.sources import read_table

#: Characters that stand in for each other: by script, case, and vowel or consonant. Others are exchanged
#: within their part of the character table.
CLASSES = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèìòùâêîôûäëïöü", "ñçß", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ", "ÑÇ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
#: Given names by gender and script; each is replaced by another of its own list.
GIVEN_NAMES = (
    ("Alice", "Amanda", "Andrea", "Angela", "Anna", "Barbara", "Camille", "Carmen", "Caroline", "Catherine", "Clara", "Claudia",
     "Deborah", "Elena", "Elizabeth", "Emily", "Emma", "Giulia", "Hannah", "Helen", "Isabel", "Jane", "Jennifer", "Jessica", "Julia",
     "Karen", "Katharina", "Laura", "Linda", "Lucía", "Margaret", "Maria", "María", "Marie", "Mary", "Michelle", "Monika", "Nancy",
     "Nina", "Olivia", "Patricia", "Rachel", "Sabine", "Sandra", "Sarah", "Sofia", "Sophie", "Susan", "Ursula"),
    ("Alexander", "Andrew", "Antonio", "Benjamin", "Brian", "Carlos", "Charles", "Daniel", "David", "Diego", "Edward", "Eric",
     "François", "George", "Giovanni", "Hans", "Henry", "James", "Jean", "John", "José", "Joseph", "Juan", "Jürgen", "Kevin", "Klaus",
     "Lucas", "Luis", "Marco", "Matthew", "Michael", "Miguel", "Nicolas", "Patrick", "Paul", "Pedro", "Peter", "Philip", "Pierre",
     "Richard", "Robert", "Stefan", "Steven", "Thomas", "Timothy", "William", "Wolfgang", "Xavier"),
    ("Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна"),
    ("Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Пётр", "Сергей"),
    ("Άννα", "Ελένη", "Μαρία", "Σοφία"),
    ("Γιώργος", "Γιάννης", "Δημήτρης", "Νίκος"),
)
_WOMAN, _MAN = r"Mrs|Ms|Miss|Frau|Mme|Sra|Señora|Madame", r"Mr|Herr|M|Sr|Señor|Monsieur"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A stretch that may hold numbers of interest, and what they look like within it.
DIGITS = re.compile(r"[+(]?\d[\d ().-]{5,}\d")
NUMBER = re.compile(
    rf"(?P<ip>(?<![\d.]){_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}(?![\d]|\.\d))"
    r"|(?P<phone>(?<![\w+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"  # North America
    r"|[1-9]\d{0,2}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d){5,13})(?!\d)"
    r"|(?<![\w+.-])(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
    # an area code or the like with its leading zero, but no date
    r"|(?<![\w+.-])(?!\d\d([ .-])\d\d\3\d{4}(?!\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ .-])\d(?:[ .-]?\d){5,8}(?![\w-]))")
#: Usual groupings of card numbers. Four by four digits are taken as they are, others with a right check digit.
FOUR_BY_FOUR = re.compile(r"(?<![\w-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?![\w-])")
CARDS = (
    re.compile(r"(?<![\w-])\d{13,19}(?![\w-])"),
    re.compile(r"(?<![\w-])\d{4}[ -]\d{6}[ -]\d{4,5}(?![\w-])"),
    re.compile(r"(?<![\w-])\d{4}(?:[ -]\d{4}){2,3}[ -]\d{1,3}(?![\w-])"),
)
#: Groups of hexadecimal digits that may be an IPv6 address.
GROUPS = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_PART = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:[-'’]\p{Lu}\p{Ll}+)*"
NAME = regex.compile(rf"\b(?:{_WOMAN}|{_MAN}|Dr)\.? (?P<name>{_PART}(?: {_PART})?)")
_TITLE = re.compile(rf"(?:{_WOMAN}|{_MAN}|Dr)\.? ")
_GIVEN = "|".join(name for names in GIVEN_NAMES for name in names)
FULL_NAME = regex.compile(rf"\b(?P<name>(?:{_GIVEN})(?: \p{{Lu}}\.)? {_PART})")
_GIVEN_AT = re.compile(rf"\b(?=[A-ZΆ-ΫА-Я])(?:{_GIVEN}) ")


def _mix(value: int, bits: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers of ``bits`` bits (an even count), or its inverse: a Feistel network."""
    half = bits // 2
    mask = (1 << half) - 1
    left, right = value >> half, value & mask
    if back:
        left, right = right, left
    for turn in range(3, -1, -1) if back else range(4):
        word = hmac.digest(key, b"%d:%d:%d" % (turn, bits, right), hashlib.sha256)
        while len(word) * 8 < half:
            word += hmac.digest(key, word, hashlib.sha256)
        left, right = right, left ^ (int.from_bytes(word, "big") & mask)
    return right << half | left if back else left << half | right


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size`` that leaves none in its place.

    The numbers are put in a secret order, and each gives the next one in it.
    """
    if size < 2:
        return value
    bits = max(2, (size - 1).bit_length() + 1 & ~1)
    for back in (False, True):
        value = _mix(value, bits, key, back)
        while value >= size:
            value = _mix(value, bits, key, back)
        if not back:
            value = (value + 1) % size
    return value


_PLACE = {c: (group, i) for group in CLASSES for i, c in enumerate(group)}


@lru_cache(maxsize=10_000)
def _place(c: str) -> tuple[str, int] | None:
    """The characters that ``c`` is exchanged with, and its place among them; None for signs and marks.

    For a letter or digit without a class of its own, these are its neighbours of the same script and kind.
    """
    kind = unicodedata.category(c)
    if c in _PLACE or kind[0] not in "LN":
        return _PLACE.get(c)
    script = unicodedata.name(c, "").split(" ")[0]
    first = ord(c) & ~0xFF
    group = "".join(o for o in map(chr, range(first, first + 256)) if o not in _PLACE and unicodedata.category(o) == kind
                    and unicodedata.name(o, "").split(" ")[0] == script)
    return group, group.index(c)


def _letters(text: str, key: bytes) -> str:
    """Exchange each character within its class; the whole text is permuted at once."""
    number, size = 0, 1
    for c in text:
        if place := _place(c):
            group, i = place
            number, size = number * len(group) + i, size * len(group)
    number, out = permute(number, size, key), []
    for c in reversed(text):
        if place := _place(c):
            number, i = divmod(number, len(place[0]))
            c = place[0][i]
        out.append(c)
    return "".join(reversed(out))


def _checks_out(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _fill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order, punctuation kept."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of an entity. Spellings of one number differ in punctuation only, and so do
    their surrogates; a card number with a right check digit gets one with a right check digit."""
    key = hmac.digest(key, kind.encode(), hashlib.sha256)
    digits = "".join(filter(str.isdigit, value))
    if kind == "ip" and ":" in value:
        return str(ipaddress.IPv6Address(permute(int(ipaddress.IPv6Address(value)), 1 << 128, key)))
    if kind == "ip":
        number = permute(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, key)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "card":
        new = _letters(digits, key)
        while _checks_out(new) != _checks_out(digits):
            new = _letters(new, key)
        return _fill(value, new)
    if kind == "phone":
        if value[0] == "+":
            first = re.split(r"[ .(-]", value[1:])[0]
            country = len(first) if len(first) < len(value) - 1 else 1
        else:
            country = int(len(digits) == 11 and digits[0] == "1")
        rest = digits[country:]
        new = _letters(rest, key)
        while (new[0] == "0") != (rest[0] == "0"):  # a leading zero marks an area code
            new = _letters(new, key)
        return _fill(value, digits[:country] + new)
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{_letters(f'{local}@{host}', key)}.{top}"
    return " ".join(_name(part, key) for part in value.split(" "))


def _name(part: str, key: bytes) -> str:
    for names in GIVEN_NAMES:
        if part in names:
            return names[permute(names.index(part), len(names), key)]
    return _letters(part, key)


def _is_address(groups: str) -> bool:
    """Whether these are an IPv6 address of some host, not the time of day or names in a program."""
    try:
        ipaddress.IPv6Address(groups)
    except ValueError:
        return False
    return len(groups.replace("::", ":").strip(":").split(":")) > 2 and any(map(str.isdigit, groups))


def _names(text: str) -> list[tuple[str, int, int]]:
    """Names with a title or a usual given name, and every other mention of these full names and surnames."""
    titled = [m.span("name") for form in (NAME, FULL_NAME) for m in form.finditer(text)]
    names = {text[a:b] for a, b in titled}
    names |= {name.split(" ")[-1] for name in names}
    if not names:
        return []
    mention = regex.compile(r"\b(?:\L<names>)\b", names=sorted(names))
    return [("name", *span) for span in {*titled, *(m.span() for m in mention.finditer(text))}]


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity, from left to right without overlap."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    for zone in DIGITS.finditer(text):
        span = zone.start(), min(zone.end() + 1, len(text))
        found += [("ip" if m["ip"] else "phone", *m.span()) for m in NUMBER.finditer(text, *span)]
        if zone.end() - zone.start() >= 13:
            found += [("card", *m.span()) for m in FOUR_BY_FOUR.finditer(text, *span)]
            found += [("card", *m.span()) for form in CARDS for m in form.finditer(text, *span)
                      if _checks_out("".join(filter(str.isdigit, m[0])))]
    found += [("ip", *m.span()) for m in GROUPS.finditer(text) if _is_address(m[0])] if ":" in text else []
    if _TITLE.search(text) or _GIVEN_AT.search(text):
        found += _names(text)
    apart: list[tuple[str, int, int]] = []
    for each in sorted(found, key=lambda f: (f[1], -f[2])):
        if not apart or each[1] >= apart[-1][2]:
            apart.append(each)
    return apart


def _pairs(docs: DataFrame, text_col: str, key: bytes) -> DataFrame:
    """Digests of every entity and of its surrogate, one row per distinct pair of a batch."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, text[a:b]) for text in batch.column(0).to_pylist() if text
                     for kind, a, b in find_entities(text)}
            yield pa.RecordBatch.from_pydict({
                "entity": pa.array([f"{kind}:{value}" for kind, value in found], pa.string()),
                "surrogate": pa.array([f"{kind}:{surrogate(kind, value, key)}" for kind, value in found], pa.string())})

    return docs.select(column(text_col)).mapInArrow(pairs, "entity string, surrogate string")


def collisions(docs: DataFrame, key: bytes, text_col: str = "text") -> int:
    """How many surrogates stand for more than one entity of the corpus."""
    ends = _pairs(docs, text_col, key).groupBy("surrogate").agg(F.min("entity").alias("a"), F.max("entity").alias("b"))
    return ends.where(F.col("a") != F.col("b")).count()


def replace_entities(docs: DataFrame, key: bytes, text_col: str = "text", found_col: str = "entities") -> DataFrame:
    """``docs`` with personal data replaced in ``text_col``, and ``found_col`` (kind, start and end in
    the original text) added or replaced.

    Null texts stay null with no entities. Rows and other columns stay as they are.
    """
    for attempt in range(8):
        drawn = hmac.digest(key, b"%d" % attempt, hashlib.sha256)
        if not collisions(docs, drawn, text_col):
            break
    else:
        raise ValueError("surrogates collide with every key drawn")
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<text:string,found:{spans}>")
    def replace(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct = pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                found, out, done = find_entities(text or ""), [], 0
                for kind, a, b in found:
                    out += [text[done:a], surrogate(kind, text[a:b], drawn)]
                    done = b
                rows.append({"text": text and "".join([*out, text[done:]]),
                             "found": [{"kind": k, "start": a, "end": b} for k, a, b in found]})
            yield pa.array(rows, struct)

    names = [c for c in docs.columns if c != found_col]
    done = docs.select(*[column(c) for c in names], replace(column(text_col)).alias("_done"))
    return done.select(*[F.col("_done.text").alias(c) if c == text_col else column(c) for c in names],
                       F.col("_done.found").alias(found_col))


#: The session setting that holds the key of :func:`document_surrogates`.
KEY = "spark.tablesmith.surrogates.key"


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and where the replaced entities stood.

    Set ``KEY`` to get the same surrogates again, as for new documents of one corpus. Without it, each
    run draws a key of its own and forgets it, so nobody can undo the replacement.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    key = spark.conf.get(KEY, None)
    return replace_entities(docs, key.encode() if key else secrets.token_bytes(32))
