"""Mixes sources to target weights along a curriculum that changes over training.

Each source's weight is a straight line over training time. Its integral is the source's
share of all words; inverting the integral tells when a word of the source is due. Every
document gets the position at which its first word is due, and the corpus is range-sorted
by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.store import in_files, located, running_total, spread, stored

WORD = r"[^\x20\x09-\x0D]+"
#: No document is repeated more often than this.
MAX_PASSES = 3


def source_targets(sources: DataFrame, weights: tuple[float, ...], emphasis: tuple[float, ...]) -> DataFrame:
    """Target words of each source: its share by weight, at most ``MAX_PASSES`` times its size.

    ``sources`` has one row per source: ``source`` and ``source_size``. What a full source
    cannot take goes to the others by weight. Taking the sources in the order in which
    they fill up, a source is full if the level that the remaining ones share exceeds its
    own. Adds ``target`` and ``slope``, the tilt of the source's weight over time.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    classed = sources.withColumn("class", (order % len(weights)).cast("int"))
    weighed = classed.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), F.col("class") + 1).cast("double").alias("weight"),
        F.element_at(F.array(*map(F.lit, emphasis)), F.col("class") + 1).cast("double").alias("late"),
        (F.lit(MAX_PASSES) * F.col("source_size")).cast("double").alias("most"),
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levelled = weighed.withColumn(
        "level",
        (
            F.sum("source_size").over(everything)
            - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        )
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
    )
    full = F.col("level") * F.col("weight") >= F.col("most")
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    targeted = levelled.withColumn("target", F.when(full, F.col("most")).otherwise(shared * F.col("weight")))
    mean = F.try_divide(F.sum(F.col("late") * F.col("target")).over(everything), F.sum("target").over(everything))
    return targeted.select(
        "source", "source_size", "target", ((F.col("late") - F.coalesce(mean, F.lit(0.0))) / 2).alias("slope")
    )


def due_time(share: Column, slope: Column) -> Column:
    """When a source has delivered ``share`` of its words, as a fraction of training.

    Inverts ``share = t + slope * (t * t - t)``, the integral of ``1 + slope * (2t - 1)``.
    """
    return 2 * share / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    emphasis: tuple[float, ...] = (-1, 0, 1),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Words taken from every document and the positions at which they are due.

    Sources in code-point order, null last, take ``weights`` in turn. ``emphasis`` moves
    the sources of each weight towards the start (-1) or the end (1) of training.

    Returns the locator ``file`` and ``row``, ``id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` and ``positions`` (between 0 and 1, one for each time the document
    is taken), sorted by first position. Documents that are not taken, null and empty texts among them, have no
    positions and come last. Equal rows are taken in turn. Other columns are ignored.
    """
    source = F.col(f"doc.`{source_col}`")
    rows = stored(
        located(documents)
        .select(
            "file",
            "row",
            F.col(f"doc.`{id_col}`").alias("id"),
            source.alias("source"),
            F.regexp_count(F.coalesce(F.col(f"doc.`{text_col}`"), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            # Not null, unlike the source itself, so that joins and windows share their partitioning.
            F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias("lane"),
        )
        .withColumn("order", spread("id", "source", "size")),
        "mix-rows",
    )
    sizes = rows.groupBy("lane").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, emphasis).select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("lane"),
        "source_size",
        "target",
        "slope",
    )
    ordered = running_total(rows, "lane", ["order", "id", "size", "row"], "size").join(targets, "lane")
    passes = F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))
    starts = F.transform(passes, lambda n: n * F.col("source_size") + F.col("before"))
    left = F.filter(starts, lambda start: (start < F.round("target")) & (F.col("size") > 0))
    taken = F.aggregate(
        left, F.lit(0).cast("long"), lambda sum_, start: sum_ + F.least(F.col("size"), F.round("target").cast("long") - start)
    )
    return ordered.select(
        "file",
        "row",
        "id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        F.transform(left, lambda start: due_time(start / F.col("target"), F.col("slope"))).alias("positions"),
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), spread("id"))


def training_order(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as the mix takes them: repeated or left out, sorted by position.

    All columns stay unchanged. A document of which the mix takes a part is taken whole.
    """
    documents = in_files(documents)
    due = mix(documents, **options).select("file", "row", F.explode("positions").alias("position"))
    return located(documents).join(due, ["file", "row"]).orderBy("position", "file", "row").select("doc.*")
