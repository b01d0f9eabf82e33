"""Line deduplication by overlapping windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import once, text_key, with_text, written
from airtrace.sources.tables import read_table


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """One row per window of consecutive lines: its place and a 128-bit hash of its lines."""
    spans = once(F.split(F.col("row.text"), "\n", -1), lambda lines: F.when(F.size(lines) >= window, F.transform(
        F.sequence(F.lit(0), F.size(lines) - window),
        lambda i: F.struct(i.alias("line"), text_key(F.slice(lines, i + 1, window)).alias("hash")))))
    return (rows.select("at", F.explode(spans).alias("w"))
            .select("w.hash.a", "w.hash.b", F.struct("at.doc_id", "at.key", "w.line").alias("place")))


def drop_repeated_windows(docs: DataFrame, window: int = 3, count_as: str | None = "lines_removed") -> DataFrame:
    """Remove every later occurrence of ``window`` consecutive lines seen before.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through. Order is
    doc_id, then line. All lines that any later occurrence covers go, so
    overlapping occurrences merge into one cut. The number of lines removed goes to
    the column ``count_as``, in place of one that is there, or nowhere if it is None.

    A null text stays null, and a text of fewer lines than the window is kept.
    Rows that repeat both doc_id and text count as one document and are cut
    alike. A null doc_id comes first. A document may end up with empty text.
    """
    spark_rows = docs.select(F.struct("*").alias("row")).withColumn(
        "at", F.struct(F.col("row.doc_id").alias("doc_id"),
                       F.xxhash64("row.doc_id", "row.text").alias("key")))
    places = _windows(spark_rows, window)
    repeated = written(places.groupBy("a", "b")
                       .agg(F.min("place").alias("first"), F.max("place").alias("last"))
                       .where(F.col("first") != F.col("last")).drop("last"), "line-windows")
    covered = (places.join(repeated, ["a", "b"]).where(F.col("place") > F.col("first"))
               .groupBy(F.col("place.key").alias("key"), F.col("place.doc_id").alias("id"))
               .agg(F.flatten(F.collect_list(F.sequence(
                   F.col("place.line"), F.col("place.line") + window - 1))).alias("covered")))
    joined = spark_rows.join(covered, (F.col("at.key") == F.col("key"))
                             & F.col("at.doc_id").eqNullSafe(F.col("id")), "left")
    kept = once(F.split(F.col("row.text"), "\n", -1), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered")), lambda i: F.get(lines, i)))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("covered").isNull(), 0).otherwise(F.size(F.array_distinct("covered")))
    fields = [F.col("row").getField(c).alias(c) for c in docs.columns if c != count_as]
    counted = [removed.alias(count_as)] if count_as else []
    out = joined.select(F.struct(*fields, *counted).alias("row"), text.alias("new"))
    return with_text(out, F.col("new"))


def run_line_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the repeats of three-line passages removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_windows(docs).select("doc_id", "lines_removed", "text")
