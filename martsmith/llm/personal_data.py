"""Finds e-mail addresses, IP addresses, card and phone numbers in texts.

Fixed patterns find the usual writings. They also label the windows that a character tagger is
fitted to; there, some of the values are written in other ways, such as a phone number without
its plus sign. The tagger then adds the values that the patterns miss. What it marks must still
be a possible value of its kind.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm import tagger as chars

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every value of the four kinds holds a digit or an at sign, of any script.
CUE = re.compile(r"[\d@＠﹫]")
#: Characters scored at once by the tagger, but for a longer text.
SCORED = 1 << 19
#: Each window with a value is learnt so many times, with other writings each time.
WRITINGS = 4
Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in DOTTED.finditer(text):
        if found.group().count(".") < 3:
            continue
        parts, start = found.group().split("."), found.start()
        for at in range(0, len(parts) - 3, 4):
            four = parts[at : at + 4]
            end = start + sum(map(len, four)) + 3
            if all(_small(part) for part in four):
                yield start, end
            start = end + 1


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        doubled = int(digit) * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _digits(text: str) -> str:
    return "".join(char for char in text if char in string.digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of the usual writings, by start and kind.

    For each kind the leftmost matches are taken, none overlapping the one before; a match that
    is no possible value is dropped as a whole.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(start, 1, end) for start, end in _addresses(text)]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(_digits(m.group()))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def is_possible(kind: int, value: str) -> bool:
    """Whether a value in an unusual writing can be of its kind."""
    value = unicodedata.normalize("NFKC", value)
    if kind == 0:
        name, at, host = value.partition("@")
        return bool(at and name.strip() and re.fullmatch(r"\s*[\w-]+(\s*\.\s*[\w-]+)+", host))
    digits = "".join(str(unicodedata.decimal(char)) for char in value if char.isdecimal())
    if kind == 1:
        parts = re.split(r"\D+", value)
        return len(parts) == 4 and all(part and int(part) <= 255 for part in parts if len(part) < 4) and max(map(len, parts)) < 4
    return _is_card(digits) if kind == 2 else 9 <= len(digits) <= 15


def _stands_alone(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def find_in(texts: list[str], tagger: chars.Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and these with what the tagger adds."""
    base = [pattern_spans(text) if CUE.search(text) else [] for text in texts]
    if tagger is None:
        return [(own, own) for own in base]
    # What a pattern has found needs no second look.
    cues = []
    for text, own in zip(texts, base, strict=True):
        places = np.array([found.start() for found in CUE.finditer(text)], np.int64)
        covered = np.zeros(len(text) + 1, bool)
        for start, _, end in own:
            covered[start:end] = True
        cues.append(places[~covered[places]])
    some = [at for at, own in enumerate(cues) if len(own)]
    added = chars.find_spans(tagger, [chars.classes(texts[at]) for at in some], [cues[at] for at in some])
    result = [(own, own) for own in base]
    for at, spans in zip(some, added, strict=True):
        text, own = texts[at], base[at]
        more = [
            (start, kind, end)
            for start, kind, end in spans
            if _stands_alone(text, start, end)
            and is_possible(kind, text[start:end])
            and not any(start < other_end and other < end for other, _, other_end in own)
        ]
        result[at] = own, sorted(own + more)
    return result


def _respelled(kind: int, value: str, chance: random.Random) -> str:
    """The same value in a writing that the patterns do not know."""
    if kind == 0:
        name, _, host = value.partition("@")
        return name + chance.choice([" @ ", " @", "@ "]) + chance.choice([host, host.replace(".", " . ")])
    digits = _digits(value)
    if kind == 1:
        return chance.choice([" . ", ". ", " ."]).join(value.split("."))
    if kind == 2:
        return chance.choice([".", "/", "  ", " - "]).join(digits[at : at + 4] for at in range(0, len(digits), 4))
    country, area, first, last = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    mark = chance.choice("-./ ")
    local = chance.choice([f"({area}) {first}{mark}{last}", f"{area}{mark}{first}{mark}{last}", f"({area}){first}{mark}{last}"])
    return chance.choice(["", "", country + mark, "00" + country + mark]) + local


def labelled_window(text: str, chance: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """A window of character classes with its tags; half of the values are respelled."""
    pieces, tags, at = [], [], 0
    for start, kind, end in pattern_spans(text):
        if start < at:
            continue
        value = text[start:end]
        value = _respelled(kind, value, chance) if chance.random() < 0.5 else value
        pieces += [text[at:start], value]
        tags += [0] * (start - at) + [2 * kind + 1] + [2 * kind + 2] * (len(value) - 1)
        at = end
    pieces.append(text[at:])
    tags += [0] * (len(text) - at)
    seen = np.append(chars.classes("".join(pieces)), np.full(chars.WIDTH, chars.BREAK))
    return seen[: chars.WIDTH], np.append(tags, np.zeros(chars.WIDTH)).astype(np.int64)[: chars.WIDTH]


def _contexts(texts: pd.Series) -> Iterator[tuple[str, bool]]:
    """Short pieces of text around one value each, and around one cue outside all values."""
    for text in texts:
        spans = pattern_spans(text)
        for start, _, end in spans:
            low = max(0, start - int.from_bytes(hashlib.blake2b(text[start:end].encode(), digest_size=1).digest()) % 24)
            yield text[low : low + chars.WIDTH], True
        others = [found.start() for found in CUE.finditer(text) if not any(start <= found.start() < end for start, _, end in spans)]
        if others:
            low = max(0, others[len(others) // 2] - chars.WIDTH // 2)
            yield text[low : low + chars.WIDTH], False


def fit_on(documents: DataFrame, text_col: str = "text", fit_windows: int = 600) -> chars.Tagger | None:
    """Fits the tagger to windows that the patterns label.

    ``fit_windows`` windows with a value, each in ``WRITINGS`` versions, and as many windows
    without one are learnt. They come from all documents and are picked by a hash of their text,
    so copies count once. Without any value to learn from there is no tagger: None is returned.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(_contexts(batch["text"])), columns=["piece", "labelled"])

    texts = documents.select(F.col(text_col).alias("text")).where(F.col("text").rlike(r"[\p{Nd}@＠﹫]"))
    pieces = texts.mapInPandas(cut, "piece string, labelled boolean").distinct()
    pick = lambda kind: [row["piece"] for row in pieces.where(kind).orderBy(F.xxhash64("piece"), "piece").limit(fit_windows).collect()]
    labelled, plain = pick(F.col("labelled")), pick(~F.col("labelled"))
    if not labelled:
        return None
    chance = random.Random(3)
    made = [labelled_window(piece, chance) for piece in WRITINGS * labelled + plain]
    return chars.fit(np.stack([seen for seen, _ in made]), np.stack([tags for _, tags in made]), len(KINDS))


def find_personal_data(documents: DataFrame, tagger: chars.Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every text.

    Returns ``id_col`` and two arrays of (``start``, ``kind``, ``end``) in code points, by start
    and order of ``KINDS``: ``base``, which the patterns find, and ``spans``, with what
    ``tagger`` adds. Null and empty texts have none; repeated rows are each returned; other
    columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].map(len).cumsum() // SCORED
            for _, part in batch.groupby(sizes, sort=False):
                found = find_in(part["text"].tolist(), tagger)
                yield pd.DataFrame(
                    {"id": part["id"].to_numpy(), "base": [_named(own) for own, _ in found], "spans": [_named(every) for _, every in found]}
                )

    kind, span = rows.schema["id"].dataType.simpleString(), "array<struct<start: int, kind: string, end: int>>"
    return rows.mapInPandas(find, f"id {kind}, base {span}, spans {span}").withColumnRenamed("id", id_col)


def _named(spans: list[Span]) -> list[dict]:
    return [{"start": start, "kind": KINDS[kind], "end": end} for start, kind, end in spans]
