"""Shards of equal row counts from a consistent-hash ring with bounded loads.

The ring is cut into cells. Every shard owns several points (virtual nodes) on it, and a
key belongs to the first shard clockwise of its cell. A shard takes no more rows than its
even share; what does not fit continues clockwise to the next shard with room. Counts
therefore differ by one at most, while a changed number of shards moves few rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.store import running_total, spread, stored

CELLS = 4096


def ring(shards: int, points: int = 64) -> list[list[int]]:
    """For each cell, all shards in the order in which they are met clockwise."""
    owned = sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8]), shard)
        for shard in range(shards)
        for point in range(points)
    )
    orders, at = [], 0
    for cell in range(CELLS):
        while at < len(owned) and owned[at][0] < cell << 52:
            at += 1
        orders.append(list(dict.fromkeys(shard for _, shard in owned[at:] + owned[:at])))
    return orders


def bounded_loads(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Divides the rows of each cell: (cell, first rank, end rank, shard, first slot).

    Every row first asks the nearest shard, then those turned away ask the next, and so
    on; a shard serves the cells in ring order until it is full.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, placed, pieces, orders = [0] * shards, dict.fromkeys(counts, 0), [], ring(shards)
    for step in range(shards):
        for cell in sorted(counts):
            shard = orders[cell][step]
            taken = min(counts[cell] - placed[cell], room[shard] - filled[shard])
            if taken:
                pieces.append((cell, placed[cell], placed[cell] + taken, shard, filled[shard]))
                placed[cell] += taken
                filled[shard] += taken
    return pieces


def assign_shards(documents: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row, with its size and checksum.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in each shard). A null text counts as empty.
    Rows with the same or a null key start in the same cell and overflow like any others;
    an empty table gives no rows. Other columns are ignored.

    The driver sees only the row count of each cell, ``CELLS`` numbers at any data size.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_col).alias("key"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("crc"),
            F.shiftright(spread(F.col(id_col)), 51).alias("cell"),
            F.lit(1).alias("one"),
        ).withColumn("order", spread("key", "size", "crc")),
        "shard-rows",
    )
    counts = {row["cell"]: row["count"] for row in rows.groupBy("cell").count().collect()}
    pieces = documents.sparkSession.createDataFrame(
        bounded_loads(counts, shards), "cell long, lo long, hi long, shard int, slot long"
    )
    by_cell = pieces.groupBy("cell").agg(F.collect_list(F.struct("lo", "hi", "shard", "slot")).alias("pieces"))
    ranked = running_total(rows, "cell", ["order", "key", "size", "crc"], "one", bins=64)
    return (
        ranked.join(F.broadcast(by_cell), "cell")
        .withColumn("piece", F.filter("pieces", lambda p: (F.col("before") >= p["lo"]) & (F.col("before") < p["hi"]))[0])
        .select(
            F.col("key").alias(id_col),
            "size",
            F.col("crc").alias("text_crc32"),
            "piece.shard",
            (F.col("piece.slot") + F.col("before") - F.col("piece.lo")).alias("slot"),
        )
    )
