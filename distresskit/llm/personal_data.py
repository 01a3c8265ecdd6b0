"""Finding personal data: patterns propose spans, checksums confirm them, words nearby adjust the score.

Keys, tokens and passwords have no checksum. A value that is assigned to such a
name counts as one if its characters are as mixed as those of a random string.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "secret")

# A possessive quantifier (++) or a look-behind only spares the search from
# starting again inside a run that has failed; the matches stay the same.
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9+/_.~=-]{12,200}+)", re.I)
SECRET_BITS = 2.8  # least entropy of a secret's characters; words have less variety over so few characters, or no digits
_HINTS = re.compile("[0-9@]")
_SEPARATORS = re.compile("[^0-9]")

#: Score of a confirmed span by itself, and words before it that raise the score.
SCORES = {
    "email": (0.8, re.compile(r"mail|contact|write|correo|courriel", re.I)),
    "ip": (0.5, re.compile(r"\bip\b|address|server|host|adresse", re.I)),
    "card": (0.7, re.compile(r"card|visa|credit|payment|tarjeta|carte|karte", re.I)),
    "phone": (0.6, re.compile(r"phone|tel|call|mobile|fax|llam", re.I)),
    "iban": (0.9, re.compile(r"iban|account|bank|cuenta|compte|konto", re.I)),
    "secret": (0.7, re.compile(r"key|auth|login|credential|bearer", re.I)),
}
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number, its first four characters moved to the end and letters as 10 to 35, leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def looks_random(value: str) -> bool:
    """Whether a value mixes letters and digits, with many different characters."""
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return mixed and -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= SECRET_BITS


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """All spans of a text as (start, end, kind, score), in order of start and then of kind."""
    if not _HINTS.search(text):
        return []
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _SEPARATORS.sub("", m[0]) if len(m[0]) >= 12 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_SEPARATORS.sub("", m[0])) <= 15]
    for m in _IBAN.finditer(text):
        number = m[0].replace(" ", "")
        if 15 <= len(number) <= 34 and mod_97(number):
            found.append((*m.span(), "iban"))
    found += [(*m.span(1), "secret") for m in _SECRET.finditer(text) if looks_random(m[1])]
    scored = []
    for start, end, kind in sorted(found, key=lambda x: (x[0], KINDS.index(x[2]))):
        score, context = SCORES[kind]
        near = context.search(text, max(0, start - CONTEXT_CHARS), start)
        scored.append((start, end, kind, round(score + CONTEXT_BONUS * bool(near), 2)))
    return scored


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("start", "end", "kind", "score")
    for batch in batches:
        spans = [[dict(zip(names, s)) for s in find_spans(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card, phone and account numbers, and assigned secrets in whole texts.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Card numbers must pass the Luhn check and international account
    numbers the mod-97 check. Returns ``doc_id`` and ``spans`` for every row:
    start, end (exclusive, in code points), kind and score. Spans of different
    kinds may overlap. A null or empty text has no spans; repeated rows are
    repeated, and an empty table gives an empty result.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _find, "doc_id long, spans array<struct<start: int, end: int, kind: string, score: double>>"
    )
