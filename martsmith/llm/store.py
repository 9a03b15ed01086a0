"""Intermediate tables in the folder that all executors share, and row locators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``, removed when Spark ends.

    Where the setting is missing, a local session gets a temporary folder; on a
    cluster that would be a different folder on every machine, so it is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="martsmith-"))
    folder = f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once and reads it back, so that a lost executor costs no recomputation."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish(df: DataFrame, folder: str) -> None:
    """Stores ``df`` as ``folder`` in one step, unless it is there already.

    The rows are written beside it first, so a ``folder`` that exists is always whole.
    """
    context = df.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    target, written = path(folder), path(f"{folder}.written-{uuid.uuid4().hex}")
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    df.write.parquet(written.toString())
    files.mkdirs(target.getParent())
    if not files.rename(written, target):
        raise OSError(f"cannot name the stored rows {folder}")


def in_files(df: DataFrame) -> DataFrame:
    """``df`` itself if its rows come straight from files, else a stored copy.

    Use it before several ``located`` calls whose locators have to agree.
    """
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
        return df
    except AnalysisException:
        return stored(df, "rows")


def located(df: DataFrame) -> DataFrame:
    """``df``'s rows as column ``doc``, with a locator (``file``, ``row``) unique to each row.

    The locator is the row's place in its Parquet file, the same on every read.
    """
    rows = in_files(df)
    place = rows.metadataColumn("_metadata")
    return rows.select(
        F.struct("*").alias("doc"),
        F.xxhash64(place["file_path"]).alias("file"),
        place["row_index"].alias("row"),
    )


def spread(*columns: Column) -> Column:
    """A non-negative 63-bit hash: a fixed pseudo-random order of the rows."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def running_total(df: DataFrame, group: str, order: list[str], amount: str, bins: int = 1024) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over earlier rows of the same ``group``.

    ``group`` must not be null. The first column of ``order`` is a ``spread`` hash. Its
    leading bits cut every group into ``bins`` ranges that are summed first, so that even
    a group that holds most rows is numbered by many tasks.
    """
    binned = df.withColumn("bin", F.shiftright(order[0], 63 - (bins - 1).bit_length()))
    earlier = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        binned.groupBy(group, "bin")
        .agg(F.sum(amount).alias("amount"))
        .select(group, "bin", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy(group, "bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.join(starts, [group, "bin"])
        .withColumn("before", F.col("start") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("bin", "start")
    )
