"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

All patterns run in time linear in the text: each starts only where a match can start, and what
was taken is not given back; account numbers, the exception, have at most 34 characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .tables import and_whole, with_text

KINDS = ("email", "ip", "card", "phone", "iban")
_SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN_CHARS = re.compile(r"[A-Z0-9](?: ?[A-Z0-9]){14,33}")
_WORD_END = re.compile(r"(?![A-Za-z0-9])")
#: Characters of a bank account number by its country, as registered.
IBAN_LENGTHS = {country: int(length) for length, countries in (entry.split(":") for entry in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE "
    "31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}

#: Words that, close to a span, make it more likely to be what its pattern says.
CONTEXT = {kind: frozenset(words.split()) for kind, words in {
    "email": "mail email contact write correo courriel",
    "ip": "ip ips ipv4 address addresses server host login adresse",
    "card": "card cards visa mastercard credit payment karte kreditkarte carte tarjeta",
    "phone": "phone telephone call tel mobile fax telefon téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
}.items()}
#: Words that, close to a span, tell that it is more likely something else.
OTHER_CONTEXT = {kind: frozenset(words.split()) for kind, words in {
    "email": "",
    "ip": "version versions release build firmware section chapter clause",
    "card": "isbn serial tracking parcel barcode",
    "phone": "points score profit growth votes",
    "iban": "",
}.items()}
#: How likely a confirmed span of each kind is personal data when no such word is near.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.95}
_WORDS = re.compile(r"[^\W_]+")


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers: every second digit from the right doubles."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """The checksum of international bank account numbers."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > taken and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < found.start():
            yield start, found.end()
            taken = found.end()


def _matching(pattern: re.Pattern, holds: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    def find(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in pattern.finditer(text) if holds(m[0]))
    return find


def _count(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _parts_up_to(address: str, most: int) -> bool:
    """Whether no part of a dotted number is above ``most`` (three digits); a part may have any number of zeros before it."""
    parts = [part.lstrip("0") for part in address.split(".")]
    return all(len(part) < 4 and int(part or 0) <= most for part in parts)


def _card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, whatever capitals or digits follow them.

    The country tells where a number ends; for other countries every end of a word is tried, the farthest first.
    """
    taken = 0
    for found in _IBAN.finditer(text):
        start = found.start()
        if start < taken or not (most := _IBAN_CHARS.match(text, start)):
            continue
        ends = [i + 1 for i in range(start, most.end()) if text[i] != " "]
        length = IBAN_LENGTHS.get(text[start:start + 2])
        for end in ends[length - 1:length] if length else reversed(ends[14:]):
            if _WORD_END.match(text, end) and mod97(text[start:end].replace(" ", "")):
                yield start, end
                taken = end
                break


#: What a text must contain for each kind, and how its spans are found.
FINDERS: dict[str, tuple[str, Callable[[str], Iterator[tuple[int, int]]]]] = {
    "email": ("@", _emails),
    "ip": (r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", _matching(_IP, lambda t: _parts_up_to(t, 255))),
    "card": (r"[0-9](?:[ -]?[0-9]){15}", _matching(_DIGITS, _card)),
    "phone": (r"\+[0-9]", _matching(_PHONE, lambda t: 8 <= _count(t) <= 15)),
    "iban": (r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]", _ibans),
}


def _near(text: str, start: int, end: int, reach: int) -> set[str]:
    """The whole words within ``reach`` characters of a span, in lower case."""
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    if start > reach:
        before = before.partition(" ")[2]
    if end + reach < len(text):
        after = after.rpartition(" ")[0]
    return set(_WORDS.findall(f"{before} {after}".lower()))


def _score(kind: str, found: str, near: set[str]) -> float:
    """Supporting words raise a score; without them, other words or the look of a version number halve it."""
    if near & CONTEXT[kind]:
        return 1 - (1 - BASE_SCORE[kind]) * 0.3
    doubtful = near & OTHER_CONTEXT[kind] or kind == "ip" and _parts_up_to(found, 30)
    return BASE_SCORE[kind] * (0.5 if doubtful else 1.0)


def find_spans(text: str, kinds: tuple[str, ...] = KINDS, reach: int = 40) -> list[tuple[str, int, int, float]]:
    """All spans of a text by kind, then start, with a score between 0 and 1."""
    return [(kind, start, end, _score(kind, text[start:end], _near(text, start, end, reach)))
            for kind in kinds for start, end in FINDERS[kind][1](text)]


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """Replace every span by its kind in angle brackets; of overlapping ones the earliest, then longest, counts."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_score: float = 0.5,
                  whole: bool = False) -> DataFrame:
    """Spans of personal data in whole texts.

    Returns one row per input row: ``doc_id``, ``spans`` (kind, start, end in characters, score; by
    kind in the order of ``KINDS``, then start) and ``masked_text``: the text with the spans that
    score at least ``least_score`` replaced, or NULL where there is none. By default that leaves numbers
    whose surroundings speak against personal data, such as "version 2.0.1.14". NULL texts have no spans;
    repeated rows get equal results. With ``whole`` each row also has its ``text`` and, as struct
    ``source``, its other columns; without, those are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            kinds: dict[int, list[str]] = {}
            for kind in KINDS:
                has = pc.match_substring_regex(texts, FINDERS[kind][0]).fill_null(False).to_numpy(zero_copy_only=False)
                for i in np.flatnonzero(has):
                    kinds.setdefault(int(i), []).append(kind)
            spans, masked = [[] for _ in range(len(texts))], [None] * len(texts)
            for i, own in kinds.items():
                own_text = texts[i].as_py()
                found = find_spans(own_text, tuple(own))
                spans[i] = [dict(zip(("kind", "start", "end", "score"), s)) for s in found]
                if sure := [s for s in found if s[3] >= least_score]:
                    masked[i] = mask(own_text, sure)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                       ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(masked, pa.string()),
                                              *(batch.columns[1:] if whole else [])],
                                             ["doc_id", "spans", "masked_text", *(["text", "source"] if whole else [])])
    rows = with_text(docs, doc_id, text, whole)
    return rows.mapInArrow(run, and_whole(f"doc_id long, spans {_SPANS}, masked_text string", rows))
