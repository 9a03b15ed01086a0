"""Removes long byte strings that occur more than once in a corpus.

Comparing every suffix would move each byte hundreds of times. Instead, anchors are picked by
content, so that equal strings of the wanted length hold an anchor at the same offset, and only
suffixes that start at an anchor are compared. Tasks sort their suffixes into runs, drop the
prefix that each shares with the one before (front coding) and exchange the runs; a loser tree
merges them without ever comparing a known common prefix again. Common prefixes in merged
order, together with the bytes before the anchors, tell exactly which strings repeat.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.store import located, stored

#: Bytes that decide whether a position is an anchor.
GRAM = 32
#: Anchors that one merging task handles, on average.
PART_ANCHORS = 100_000
#: Text bytes whose suffixes make up one run.
RUN_BYTES = 64 << 20
#: A gram is common if it starts more than one in so many anchors.
COMMON_GRAMS = 1_000
PLACE = ["file", "row"]
#: An anchor travels as part * POSITIONS + position.
POSITIONS = 1 << 32


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose gram has the least hash in some string of ``length`` bytes, and the hashes."""
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, factor, done = raw.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while done < GRAM:
        grams = grams[:-done] * np.uint64(pow(factor, done, 1 << 64)) + grams[done:]
        done *= 2
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    width = length - GRAM + 1
    least = _sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    found = np.nonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)[0]
    return found, grams[found]


def front_code(suffixes: list[bytes]) -> tuple[list[int], bytes]:
    """Shared prefix length with the one before, and all remaining bytes, of sorted strings."""
    shared, rest, last = [], [], b""
    for suffix in suffixes:
        known = common_prefix(last, suffix, 0)
        shared.append(known)
        rest.append(suffix[known:])
        last = suffix
    return shared, b"".join(rest)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes already."""
    most = min(len(a), len(b))
    if a[known:most] == b[known:most]:
        return most
    step = 8
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted front-coded runs: (run, index, common prefix with the one before).

    Each waiting suffix carries its common prefix with the last winner it met. The longer
    prefix wins without a look at the strings; only equal prefixes are compared, from there on.
    """
    count = 1 << max(0, len(runs) - 1).bit_length()
    index = [0] * len(runs)
    ended = (-1, None, -1)

    def head(run: int) -> tuple:
        if run < len(runs) and index[run] < len(runs[run][1]):
            at = index[run]
            return runs[run][0][at], runs[run][1][at], run
        return ended

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[1] is None:
            return a, b
        known = common_prefix(a[1], b[1], a[0])
        if a[1][known : known + 1] <= b[1][known : known + 1]:
            return a, (known, b[1], b[2])
        return b, (known, a[1], a[2])

    losers = [ended] * count

    def start(node: int) -> tuple:
        if node >= count:
            return head(node - count)
        winner, losers[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1)
    while winner[1] is not None:
        shared, _, run = winner
        yield run, index[run], shared
        index[run] += 1
        winner, node = head(run), (run + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_spans(shared: np.ndarray, suffixes: list[bytes], lefts: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """First and last offset before each anchor at which a repeated string starts, or -1.

    ``suffixes`` are in merged order with their ``shared`` prefixes; ``lefts`` hold the bytes
    before each anchor in reverse; ``owners`` counts the places of each entry. A string that
    starts ``offset`` bytes before the anchor repeats if another entry has the same bytes on
    both sides.
    """
    count = len(suffixes)
    right, left = np.array([len(x) for x in suffixes]), np.array([len(x) for x in lefts])
    order = np.array(sorted(range(count), key=lefts.__getitem__), np.int64)
    shared_left = np.zeros(count, np.int64)
    for at in range(1, count):
        shared_left[at] = common_prefix(lefts[order[at - 1]], lefts[order[at]], 0)
    spans = np.full((count, 2), -1)
    left_class = np.zeros(count, np.int64)
    for offset in range(length - GRAM + 1):
        fits = np.nonzero((right >= length - offset) & (left >= offset))[0]
        if not len(fits):
            continue
        left_class[order] = np.cumsum(shared_left < offset)
        both = np.cumsum(shared < length - offset)[fits] * (count + 1) + left_class[fits]
        _, which, copies = np.unique(both, return_inverse=True, return_counts=True)
        again = fits[(copies[which] > 1) | (owners[fits] > 1)]
        spans[again, 1] = offset
        spans[again[spans[again, 0] < 0], 0] = offset
    return spans


def _pack(numbers, kind=np.int64) -> bytes:
    return zlib.compress(np.asarray(numbers, kind).tobytes(), 1)


def _unpack(packed: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), kind)


RUN = "part int, shared binary, sizes binary, rest binary, left_sizes binary, lefts binary, owners binary, files binary, rows binary, starts binary"


def _code_run(part: int, entries: dict[tuple[bytes, bytes], list[tuple[int, int, int]]]) -> dict:
    """One sorted run; entries with equal bytes on both sides are one."""
    keys = sorted(entries)
    shared, rest = front_code([suffix for suffix, _ in keys])
    places = [place for key in keys for place in entries[key]]
    files, rows, starts = zip(*places, strict=True)
    return {
        "part": part,
        "shared": _pack(shared, np.int16),
        "sizes": _pack([len(suffix) for suffix, _ in keys], np.int16),
        "rest": zlib.compress(rest, 1),
        "left_sizes": _pack([len(left) for _, left in keys], np.int16),
        "lefts": zlib.compress(b"".join(left for _, left in keys), 1),
        "owners": _pack([len(entries[key]) for key in keys], np.int32),
        "files": _pack(files),
        "rows": _pack(rows),
        "starts": _pack(starts, np.int32),
    }


def _read_run(run) -> tuple[list[int], list[bytes], list[bytes]]:
    shared, rest, lefts = _unpack(run.shared, np.int16).tolist(), zlib.decompress(run.rest), zlib.decompress(run.lefts)
    suffixes, last, at = [], b"", 0
    for known, size in zip(shared, _unpack(run.sizes, np.int16).tolist(), strict=True):
        last = last[:known] + rest[at : at + size - known]
        at += size - known
        suffixes.append(last)
    ends = np.cumsum(_unpack(run.left_sizes, np.int16), dtype=np.int64).tolist()
    return shared, suffixes, [lefts[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def _merge_part(part: pd.DataFrame, length: int) -> pd.DataFrame:
    """Merges the runs of one part and returns the repeated bytes around each anchor."""
    runs = [_read_run(run) for run in part.itertuples()]
    merged = list(merge_runs([(shared, suffixes) for shared, suffixes, _ in runs]))
    owned = [_unpack(run.owners, np.int32) for run in part.itertuples()]
    spans = repeated_spans(
        np.array([shared for _, _, shared in merged]),
        [runs[run][1][at] for run, at, _ in merged],
        [runs[run][2][at] for run, at, _ in merged],
        np.array([owned[run][at] for run, at, _ in merged]),
        length,
    )
    by_run = [np.zeros((len(count), 2), np.int64) for count in owned]
    for (run, at, _), span in zip(merged, spans, strict=True):
        by_run[run][at] = span
    span = np.concatenate([np.repeat(own, count, axis=0) for own, count in zip(by_run, owned, strict=True)])
    files, rows, starts = (
        np.concatenate([_unpack(run, kind) for run in part[name]]) for name, kind in (("files", np.int64), ("rows", np.int64), ("starts", np.int32))
    )
    out = pd.DataFrame({"file": files, "row": rows, "start": starts - span[:, 1], "end": starts - span[:, 0] + length})
    return out[span[:, 0] >= 0]


def remove_repeats(documents: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are compared as UTF-8 bytes, within and across documents. Returns ``id_col``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``, and with
    ``with_text`` the remaining bytes as ``kept``. Null counts as empty, shorter texts are
    never touched, and repeated rows remove each other. Other columns are ignored.
    """
    rows = located(documents).select(
        *PLACE, F.col(f"doc.`{id_col}`").alias("id"), F.coalesce(F.col(f"doc.`{text_col}`"), F.lit("")).cast("binary").alias("text")
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(text, np.uint8), length) for text in batch["text"]]
            count = [len(position) for position, _ in found]
            yield pd.DataFrame(
                {
                    "file": np.repeat(batch["file"], count),
                    "row": np.repeat(batch["row"], count),
                    "position": np.concatenate([position for position, _ in found]),
                    "gram": np.concatenate([gram for _, gram in found]).view(np.int64),
                }
            )

    anchored = stored(rows.drop("id").mapInPandas(find, "file long, row long, position int, gram long"), "anchors")
    total = anchored.count()
    parts = -(-total // PART_ANCHORS) or 1
    again = stored(anchored.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "repeated-grams")
    # Fewer than COMMON_GRAMS grams can each hold more than that share of all anchors, so they fit every
    # task, and their anchors stay where they are. The anchors of other grams move to their gram.
    is_common = F.col("n") > total / COMMON_GRAMS
    common = F.broadcast(again.where(is_common).select("gram"))
    rare = anchored.join(common, "gram", "left_anti").join(again.where(~is_common).select("gram"), "gram")
    wanted = stored(
        anchored.join(common, "gram")
        .unionByName(rare)
        .groupBy(*PLACE)
        .agg(F.collect_list(F.pmod(F.xxhash64("gram"), F.lit(parts)) * POSITIONS + F.col("position")).alias("anchors")),
        "repeated-anchors",
    )

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[int, dict] = {}
        read = 0
        for batch in batches:
            for file, row, text, found in zip(batch["file"], batch["row"], batch["text"], batch["anchors"], strict=True):
                for part, at in zip((found // POSITIONS).tolist(), (found % POSITIONS).tolist(), strict=True):
                    sides = text[at : at + length], text[max(0, at - length + GRAM) : at][::-1]
                    runs.setdefault(part, {}).setdefault(sides, []).append((file, row, at))
                read += len(text)
                if read > RUN_BYTES:
                    yield pd.DataFrame([_code_run(part, run) for part, run in runs.items()])
                    runs, read = {}, 0
        if runs:
            yield pd.DataFrame([_code_run(part, run) for part, run in runs.items()])

    spans = (
        rows.join(wanted, PLACE)
        .select(*PLACE, "text", "anchors")
        .mapInPandas(sort, RUN)
        .groupBy("part")
        .applyInPandas(lambda part: _merge_part(part, length), "file long, row long, start int, end int")
        .groupBy(*PLACE)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [_cut(text, found if found is not None else []) for text, found in zip(batch["text"], batch["spans"], strict=True)]
            out = pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len)})
            out["n_removed"] = [size - len(kept) for size, (kept, _) in zip(out["n_bytes"], done, strict=True)]
            out["n_spans"] = [count for _, count in done]
            out["kept_sha256"] = [hashlib.sha256(kept).hexdigest() for kept, _ in done]
            if with_text:
                out["kept"] = [kept for kept, _ in done]
            yield out

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return rows.join(spans, PLACE, "left").select("id", "text", "spans").mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def _cut(text: bytes, spans) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of runs removed."""
    kept, count, at = [], 0, 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start > at or not count:
            kept.append(text[at:start])
            count += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), count
