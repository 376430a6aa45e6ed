"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts, disguised ones, too.

Plainly written data are found by patterns. For the rest, a text is rewritten
step by step: letters and digits that only look like ASCII ones, invisible
characters, "(at)" and "dot", and spelled-out digits become what they stand
for. Each rewritten part remembers its place, so what the patterns find in the
rewritten text is reported as places in the original.

Places count code points, ends exclusive. Null and empty texts have no data;
repeated rows are each searched. The time grows in proportion to a text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.llm.texts import field, map_texts

#: In the order in which data that start together are listed; the disguised kinds follow.
KINDS = ("email", "ip", "card", "phone")
HIDDEN = "hidden_"
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?+")  # every number is read once, with or without the rest
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Around each @ in turn, so that long runs of letters are read once."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start, domain = low + len(before.rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        low = at + 1
        if start < at and domain:
            yield start, domain.end()
            low = domain.end()
        at = text.find("@", low)


def ips(text: str) -> Iterator[Span]:
    return (m.span() for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))


def _is_card(text: str) -> bool:
    digits = _digits(text) if len(text) < 40 else []
    return 12 <= len(digits) <= 19 and _luhn(digits)


def cards(text: str) -> Iterator[Span]:
    return (m.span() for m in _CARD.finditer(text) if _is_card(m[0]))


def phones(text: str) -> Iterator[Span]:
    return (m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)


_FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (emails, ips, cards, phones)))

# What disguises stand for ----------------------------------------------------

#: Cyrillic and Greek letters and the Latin ones they look like.
LOOKALIKES = dict(zip("аеіјорсухѕһԁԛԝАВЕІЈКМНОРСТУХЅοαιυνρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeijopcyxshdqwABEIJKMHOPCTYXSoaiuvpABEZHIKMNOPTYX", strict=True))
#: The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(i % 10)
    for i, word in enumerate(
        "zero one two three four five six seven eight nine null eins zwei drei vier fünf sechs sieben acht neun "
        "zéro un deux trois quatre cinq six sept huit neuf cero uno dos tres cuatro cinco seis siete ocho nueve".split()
    )
}
#: So many spelled-out digits in a row are a number that somebody hides.
SPELLED_DIGITS = 7

_UNUSUAL = re.compile("[­Ͱ-\U0010ffff]")
_INVISIBLE = "­​‌‍‎‏⁠﻿"
_WORD = rf"(?:{'|'.join(sorted(DIGIT_WORDS, key=len, reverse=True))})"
_SPELLED = re.compile(rf"(?i)\b(?:plus[\s,-]+)?(?:{_WORD}|[0-9])\b(?:[\s,.-]{{1,3}}(?:{_WORD}|[0-9])\b){{{SPELLED_DIGITS - 1},}}+")
_SPELLED_WORDS = {*DIGIT_WORDS, *"0123456789"}
_TOKEN = re.compile(rf"(?i)plus|{_WORD}|[0-9]")
_DOTS = r"dot|punkt|point|punto"
#: "name (at) host (dot) org", or in bare words "name at host dot org"; a bare "at" alone is a word like any other.
_BRACKETED = re.compile(r"(?i)(?<=[\w%+-])\s?[(\[{<]\s?(?:at|@|arroba)\s?[)\]}>]\s?(?=\w)")
_AT_SIGNS = [f"{bracket}{space}{at}" for bracket in "([{<" for space in ("", " ") for at in ("at", "@", "arroba")]
_BRACKETED_DOT = re.compile(rf"(?i)(?<=[\w-])\s?[(\[{{<]\s?(?:{_DOTS}|\.)\s?[)\]}}>]\s?(?=\w)")
_BARE = re.compile(rf"(?i)(?<=[\w%+-])( (?:at|arroba) |@|\s?[(\[{{<]\s?(?:at|@|arroba)\s?[)\]}}>]\s?)([\w-]{{1,63}})((?: (?:{_DOTS}) [\w-]{{1,63}}){{1,4}})")
_BARE_DOT = re.compile(rf"(?i) (?:{_DOTS}) ")


@cache
def _looks_like(character: str) -> str:
    if character in _INVISIBLE:
        return ""
    plain = LOOKALIKES.get(character) or unicodedata.normalize("NFKC", character)
    return plain if len(plain) == 1 and plain.isascii() else character


class Rewritten:
    """A text with some parts replaced, and where each part came from."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        self.parts, self.places, self.sources = [], [], []
        self.at = end = 0
        for start, stop, new in sorted(edits):
            if start >= end:
                self._add(text[end:start], end, None)
                self._add(new, start, stop)
                end = stop
        self._add(text[end:], end, None)
        self.text = "".join(self.parts)

    def _add(self, part: str, start: int, stop: int | None) -> None:
        if part:
            self.parts.append(part)
            self.places.append(self.at)
            self.sources.append((start, stop))
            self.at += len(part)

    def source(self, span: Span) -> tuple[int, int, bool]:
        """The original's (start, end) of a span, and whether anything in it was replaced."""
        first, last = bisect_right(self.places, span[0]) - 1, bisect_right(self.places, span[1] - 1) - 1
        (start, replaced), (end, until) = self.sources[first], self.sources[last]
        start = start if replaced is not None else start + span[0] - self.places[first]
        end = until if until is not None else end + span[1] - self.places[last]
        return start, end, first != last or until is not None


def _looks(text: str) -> list[tuple[int, int, str]]:
    found = ((m.start(), m.end(), _looks_like(m[0])) for m in _UNUSUAL.finditer(text))
    return [e for e in found if text[e[0]] != e[2]]


def _spelled(text: str) -> list[tuple[int, int, str]]:
    # Most texts have no such row of words; this tells fast. Signs may stick to its first and last word.
    words = text.lower().replace(",", " ").replace(".", " ").replace("-", " ").split()
    if b"\1" * (SPELLED_DIGITS - 2) not in bytes(map(_SPELLED_WORDS.__contains__, words)):
        return []
    return [(*m.span(), "".join("+" if t.lower() == "plus" else DIGIT_WORDS.get(t.lower(), t) for t in _TOKEN.findall(m[0]))) for m in _SPELLED.finditer(text)]


def _at_and_dot(text: str) -> list[tuple[int, int, str]]:
    lower, edits = text.lower(), []
    if any(sign in lower for sign in _AT_SIGNS):
        edits = [(*m.span(), "@") for m in _BRACKETED.finditer(text)]
    if edits or "@" in text:
        edits += [(*m.span(), ".") for m in _BRACKETED_DOT.finditer(text)]
    if any(f" {dot} " in lower for dot in _DOTS.split("|")):
        for m in _BARE.finditer(text):
            edits.append((*m.span(1), "@"))
            edits += [(*d.span(), ".") for d in _BARE_DOT.finditer(text, m.start(3), m.end(3))]
    return edits


def hidden(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of data that show only once the text is rewritten."""
    steps: list[Rewritten] = []
    for transducer in (_looks, _at_and_dot, _spelled):
        now = steps[-1].text if steps else text
        edits = transducer(now)
        if edits:
            steps.append(Rewritten(now, edits))
    if not steps:
        return
    for kind, find in {**_FINDERS, "number": _bare_numbers}.items():
        for span in find(steps[-1].text):
            changed = False
            for step in reversed(steps):
                start, end, here = step.source(span)
                span, changed = (start, end), changed or here
            if changed:
                yield *span, "phone" if kind == "number" else kind


def _bare_numbers(text: str) -> Iterator[Span]:
    """Digits in one piece that may be a phone number without its plus sign."""
    return (m.span() for m in re.finditer(r"(?<![0-9+.@-])[0-9]{7,15}(?![0-9@.-])", text) if not _is_card(m[0]))


def _side_by_side(text: str) -> Iterator[tuple[int, int, str]]:
    """Card numbers next to other numbers, which as a whole are no card number."""
    for run in _CARD.finditer(text):
        if not _is_card(run[0]):
            for m in re.finditer(r"[0-9]{13,19}|(?:[0-9]{4}[\x20-]){3}[0-9]{4}", run[0]):
                if _is_card(m[0]) and not run[0][m.end() : m.end() + 1].isdigit() and not run[0][: m.start()][-1:].isdigit():
                    yield run.start() + m.start(), run.start() + m.end(), "card"


def search(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, in order."""
    plain = [(start, end, kind) for kind, find in _FINDERS.items() for start, end in find(text)]
    order = {k: i for i, k in enumerate((*KINDS, *(HIDDEN + k for k in KINDS)))}
    known: dict[str, list[Span]] = {k: sorted(s[:2] for s in plain if s[2] == k) for k in KINDS}

    def is_new(start: int, end: int, kind: str) -> bool:
        i = bisect_right(known[kind], (start, len(text))) - 1
        return i < 0 or known[kind][i][1] < end

    added = {(start, end, HIDDEN + kind) for source in (hidden(text), _side_by_side(text)) for start, end, kind in source if is_new(start, end, kind)}
    return sorted([*plain, *added], key=lambda s: (s[0], order[s[2]], s[1]))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``personal_data``: start, end and kind of every find, in order. A column of that name is replaced."""

    def start() -> Callable[[list], list]:
        return lambda texts: [[[dict(zip(("start", "end", "kind"), s)) for s in search(t.decode())] if t else [] for t in texts]]

    return map_texts(docs, docs.columns if keep is None else keep, [field("personal_data", SPANS)], start, text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the texts by their kinds in capitals, overlapping ones by the first; nulls stay null."""

    def masked(whole: str) -> str:
        parts, at = [], 0
        for start, end, kind in search(whole):
            if start >= at:
                parts += [whole[at:start], f"[{kind.removeprefix(HIDDEN).upper()}]"]
            at = max(at, end)
        return "".join([*parts, whole[at:]])

    def start() -> Callable[[list], list]:
        return lambda texts: [[None if t is None else masked(t.decode()) for t in texts]]

    return map_texts(docs, docs.columns, [field(text, "string")], start, text).select(*(F.col(f"`{c}`") for c in docs.columns))
