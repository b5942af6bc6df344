"""Read delivered CSV files from storage, with line numbers.

Spark splits large files across tasks, so a task does not know how many lines
stand before its part.  Each line first gets a number within its split; the
counts of the splits before it then give its number in the file.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.lookup import broadcast_if_small
from starloom.session import stored

#: Beyond this many splits, their line counts are joined by shuffle instead of broadcast.
SPLIT_BROADCAST_ROWS = 500_000


def _below(folder: str, path: Column) -> Column:
    """A file's path relative to ``folder``."""
    root = urlparse(folder).path.rstrip("/") + "/"
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, F.locate(root, plain) + len(root), F.length(plain))


def read_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All files below ``folder``, empty ones included, and their lines.

    Files have the column ``source_file``, the path below ``folder``; lines also have
    ``line_no`` (from 1, headers included) and ``line``.  Lines end at a line feed; text after
    the last one is a line unless it is empty.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    files = spark.createDataFrame([(f,) for f in text.inputFiles()], "path string").select(_below(folder, F.col("path")).alias("source_file"))
    read = stored(text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    ))
    splits = read.groupBy("path", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    lines = read.join(broadcast_if_small(stored(starts), SPLIT_BROADCAST_ROWS), ["path", "split"])
    return files, lines.select(_below(folder, F.col("path")).alias("source_file"), (F.col("id") + F.col("shift")).alias("line_no"), "line")
