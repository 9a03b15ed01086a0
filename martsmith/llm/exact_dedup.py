"""Exact deduplication with streaming state that never expires.

Rows arrive as a stream of digests. For each digest, a disk-backed state store keeps the
number of copies, the stable id of the row to keep and its locator, so later arrivals are
recognised however late they come. Rows whose digest was seen before are then compared
byte by byte, and digests that stand for different texts are split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.store import in_files, located, publish, shared_folder, stored

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
PLACE = ["file", "row"]


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def normalised(text: Column) -> Column:
    """The text without white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _group() -> list[Column]:
    """Of equal texts, one that was delivered earlier stays, then the longest original, the smallest id, the first place."""
    return [
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("delivery", "shortness", "id", *PLACE)).alias("keep"),
        F.max("delivery").alias("latest"),
    ]


def seen_digests(arrivals: DataFrame, folder: str, delivery: int) -> DataFrame:
    """Copies and kept row of each digest of a ``delivery``, from the stream of all ``arrivals`` in ``folder``."""
    session = arrivals.sparkSession.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Reserving log space ahead would cost far more disk than small states need.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    updates = f"{folder}/updates"
    stream = (
        session.readStream.schema(arrivals.schema)
        .parquet(f"{folder}/arrivals")
        .groupBy("digest")
        .agg(*_group())
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/state")
        .trigger(availableNow=True)
        .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{updates}/batch={batch}"))
    )
    stream.start().awaitTermination()
    if arrivals.isEmpty():
        return arrivals.groupBy("digest").agg(*_group()).drop("latest")
    # A digest that arrived in several batches has its final state in the one with most copies.
    # Batches from before this delivery are skipped by the statistics of their files.
    written = arrivals.sparkSession.read.parquet(updates).where(F.col("latest") >= delivery)
    return written.groupBy("digest").agg(F.max(F.struct("copies", "keep")).alias("last")).select("digest", "last.*")


def find_copies(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    state: str | None = None,
    delivery: int = 0,
) -> DataFrame:
    """Groups rows whose texts are equal apart from white space.

    Returns one row per document: ``file`` and ``row`` (its locator), ``id``, ``digest``
    (of the text without white space), ``keep_id``, ``copies`` and ``kept``. Exactly one row
    of each group is kept, also where rows repeat with the same id. Null and empty texts
    are equal. A null id sorts first. An empty table gives no rows.

    With a ``state`` folder on shared storage, copies of earlier deliveries are found too, also
    those of earlier sessions. Number deliveries upwards; a row delivered earlier stays, and
    ``copies`` counts all deliveries. A delivery that stopped is repeated under its number, with the
    same rows. Documents must then come straight from Parquet files that stay in place, since the
    texts of earlier hits are read again there, and ids and texts keep their column names and types.
    """
    rows = located(documents)
    text = F.col(f"doc.`{text_col}`")
    folder = state or shared_folder(documents.sparkSession, "copies")
    if state:
        if in_files(documents) is not documents:
            raise ValueError("with a state folder, documents must come straight from Parquet files")
        path = documents.metadataColumn("_metadata")["file_path"]
        publish(documents.select(F.xxhash64(path).alias("file"), path.alias("path")).distinct(), f"{folder}/files/delivery={delivery}")
    own = rows.select(
        *PLACE,
        F.col(f"doc.`{id_col}`").alias("id"),
        (-F.char_length(F.coalesce(text, F.lit("")))).alias("shortness"),
        digest(normalised(text)).alias("digest"),
    )
    publish(own, f"{folder}/arrivals/delivery={delivery}")
    delivered = own.withColumn("delivery", F.lit(delivery)).schema
    arrivals = documents.sparkSession.read.schema(delivered).parquet(f"{folder}/arrivals").where(F.col("delivery") == delivery)
    matched = stored(arrivals.join(seen_digests(arrivals, folder, delivery), "digest"), "matched")

    hits = matched.where("copies > 1").select(*PLACE, "digest")
    texts = rows.select(*PLACE, text.alias("text")).join(hits, PLACE).select(*PLACE, "digest", normalised(F.col("text")).alias("text"))
    members = matched.select(*PLACE, "delivery", "id", "shortness")
    if state:
        earlier = matched.where(F.col("keep.delivery") < delivery).select("digest", "keep.*").distinct()
        texts = texts.unionByName(_earlier_texts(earlier, folder, text_col))
        members = members.unionByName(earlier.select(members.columns))
    collisions = stored(
        texts.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last")).where("first != last").select("digest"),
        "collisions",
    )
    if not collisions.isEmpty():
        apart = texts.join(collisions, "digest", "left_semi").join(members, PLACE)
        groups = apart.groupBy("digest", "text").agg(*_group())
        split = apart.join(groups, ["digest", "text"]).where(F.col("delivery") == delivery).select(matched.columns)
        matched = matched.join(collisions, "digest", "left_anti").unionByName(split)
    return matched.select(
        *PLACE,
        "id",
        "digest",
        F.col("keep.id").alias("keep_id"),
        "copies",
        ((F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))).alias("kept"),
    )


def _earlier_texts(earlier: DataFrame, folder: str, text_col: str) -> DataFrame:
    """Normalised texts of rows delivered ``earlier``, read from their files by their locators."""
    spark = earlier.sparkSession
    files = spark.read.parquet(f"{folder}/files").join(earlier, "file", "left_semi")
    # Only the names of the files come to the driver, as for any scan.
    paths = [row["path"] for row in files.select("path").distinct().collect()]
    if not paths:
        return earlier.select(*PLACE, "digest", F.lit("").alias("text"))
    rows = located(spark.read.parquet(*paths)).select(*PLACE, normalised(F.col(f"doc.`{text_col}`")).alias("text"))
    return rows.join(earlier.select(*PLACE, "digest"), PLACE).select(*PLACE, "digest", "text")


def drop_copies(documents: DataFrame, state: str | None = None, **options) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged.

    With a ``state`` folder, rows that copy an earlier delivery go as well; see ``find_copies``.
    """
    documents = documents if state else in_files(documents)
    dropped = find_copies(documents, state=state, **options).where("not kept")
    return located(documents).join(dropped, PLACE, "left_anti").select("doc.*")
