"""The JSON Lines archive of management-API records: scan, write and read back.

Read order matters: the name read last wins the AP lookups and breaks as-of
ties. Within a site and record type the order is the file's epoch-seconds
suffix (the current, unsuffixed file last), then the line. ``seq`` numbers
rows in that order; it is computed per block of a file's lines plus the row
counts of all earlier blocks, never with one window over a whole site and
type, and a block stays bounded even if a file was never rotated.

The sink writes the landed layout, ``<site>/<Type>[_<epoch s>].json``, gzipped if
asked to, and the reader recovers the order of all lines from the files alone.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrace.functions.json import is_json
from airtrace.operators.dimension import join_dimension, materialise, materialise_counted, sized_broadcast
from airtrace.operators.ordered import deal_rows, row_ordinal, running_sum
from airtrace.session import scratch_dir
from airtrace.sources.tables import (ARCHIVE_TABLES, ENVELOPE, file_rank, file_suffix, read_table,
                                     with_record_type)

# Bytes of an archive file after which the sink starts a new one.
MAX_FILE_BYTES = 256 << 20

# Lines of one file per block of the read-order scans, so a file that was
# never rotated is still numbered by many tasks.
LINES_PER_BLOCK = 100_000

# Ending of the name of a compressed archive file, after that of the file inside.
GZIPPED = ".gz"


def read_block(lines_per_block: int = LINES_PER_BLOCK):
    """Block of the read order: (file rank, line number / ``lines_per_block``).

    It never decreases along (file rank, line, record id), as the blocked
    scans require, and bounds a block whatever the size of a file.
    """
    return F.struct(file_rank().alias("file"),
                    F.floor(F.col("line_no") / F.lit(lines_per_block)).alias("part"))


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """The envelope columns of all five archive tables, with their record type."""
    parts = [with_record_type(read_table(spark, root, t), t)
             .select("site", "record_type", "file_name", "line_no", "record_id")
             for t in ARCHIVE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_seq(rows: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Add ``suffix`` and ``seq``: 1-based read position within (site, record_type).

    Different rows that claim the same file and line are ordered by record id.
    """
    staged = (rows.withColumn("suffix", file_suffix()).withColumn("__file_rank", file_rank())
              .withColumn("__blk", read_block(lines_per_block)))
    numbered = row_ordinal(staged, ["site", "record_type"], "__blk",
                           ["__file_rank", "line_no", "record_id"], "seq", rows.count())
    return numbered.drop("__file_rank", "__blk")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every archive row with its read position."""
    return with_seq(archive_rows(spark, root)).select(
        "site", "record_type", "file_name", "line_no", "suffix", "record_id", "seq")


def write_lines(lines: DataFrame, out_dir: str, rows: int | None = None, compress: bool = False,
                text: Column | None = None) -> None:
    """Write each (site, file_name) of ``lines`` as the one file ``<out_dir>/<site>/<file_name>``.

    ``lines`` has ``site``, ``file_name``, the text ``line`` and ``place``, which orders
    the lines of a file. Spark names its files itself, so each is written to a folder of
    its own and then moved; moving changes no data. An existing file is never replaced.

    With ``text``, which makes a line from the other columns, ``lines`` needs no ``line``.
    The text is made where its file is written: records are smaller to move and sort.

    Where the number of ``rows`` is given, the number of tasks follows from it. With
    ``compress`` files are gzipped and named ``<file_name>.gz``.
    """
    spark = lines.sparkSession
    staged = f"{out_dir.rstrip('/')}/_staged-{uuid.uuid4().hex[:12]}"
    file = ["site", "file_name"]
    dealt = lines.repartition(*file) if rows is None else deal_rows(lines, rows, *file)
    line = F.col("line") if text is None else text.alias("line")
    (dealt.sortWithinPartitions(*file, "place").select(*file, line).write.partitionBy(*file)
     .text(staged, compression="gzip" if compress else "none"))
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    config = spark._jsc.hadoopConfiguration()
    files = path_of(out_dir).getFileSystem(config)
    for status in files.globStatus(path_of(f"{staged}/*/*/part-*")):
        part = status.getPath()
        name, site = (unquote(level.getName().split("=", 1)[1])
                      for level in (part.getParent(), part.getParent().getParent()))
        folder = path_of(path_of(out_dir), site)
        files.mkdirs(folder)
        to = path_of(folder, name + GZIPPED if compress else name)
        taken = any(files.exists(path_of(folder, name + ending)) for ending in ("", GZIPPED))
        if taken or not files.rename(part, to):
            raise FileExistsError(f"cannot write {to.toString()}")
    files.delete(path_of(staged), True)


def landed_record(columns: list[str]) -> Column:
    """A record as it is archived: its envelope under the landed names, then its payload fields."""
    named = {"record_id": "@id", "ts": "$timestamp", "local_ts": "$local_timestamp"}
    places = ("site", "record_type", "file_name", "line_no", "suffix", "seq")
    return F.struct(*[F.col(c).alias(named.get(c, c)) for c in columns if c not in places])


def archive_files(records: DataFrame, max_bytes: int = MAX_FILE_BYTES,
                  lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Lines for :func:`write_lines`: the file of each record follows from the bytes before it.

    Records have the archive envelope, ``record_type`` and ``seq``. A record belongs to
    the file in whose share of ``max_bytes`` it starts, so no file exceeds the limit by
    more than one record. Bytes are summed per block of ``lines_per_block`` records and
    over the blocks before it, never over a whole site and type in one task. A full file
    is named ``<type>_<epoch s>.json`` after its last collection time, or the next free
    second; the last file has no suffix.
    """
    files, _ = _archive_files(records, max_bytes, lines_per_block)
    return files.select("site", "file_name", "place", F.to_json("record").alias("line"))


def _archive_files(records: DataFrame, max_bytes: int, lines_per_block: int) -> tuple[DataFrame, int]:
    """:func:`archive_files` with the ``record`` in place of its line, and the number of lines.

    Only the size of a line takes part in the sums. They give the stretch of ``seq`` that each
    file takes from a block, and the lines themselves are made when their files are written.
    """
    stream = ["site", "record_type"]
    record = landed_record(records.columns)
    stored, rows = materialise_counted(records.withColumn("__size", F.octet_length(F.to_json(record)) + 1),
                                       "archive-records")
    stored = stored.withColumn("__blk", F.floor(F.col("seq") / lines_per_block))
    sums = running_sum(stored.select(*stream, "local_ts", "seq", "__blk", "__size"), stream, "__blk", ["seq"],
                       "__size", "__upto", rows)
    parts = materialise(
        sums.groupBy(*stream, "__blk", F.floor((F.col("__upto") - F.col("__size")) / max_bytes).alias("__file"))
        .agg(F.min("seq").alias("__from"), F.max("seq").alias("__to"), F.max(F.floor(F.col("local_ts") / 1000)).alias("__s")),
        "archive-parts")
    order = Window.partitionBy(*stream).orderBy("__file")
    files = parts.groupBy(*stream, "__file").agg(F.max("__s").alias("__s")).withColumn("__n", F.row_number().over(order))
    # Seconds rise from file to file: each is at least one above the one before.
    second = F.max(F.col("__s") - F.col("__n")).over(order) + F.col("__n")
    suffix = F.when(F.lead("__file").over(order).isNull(), "").otherwise(F.concat(F.lit("_"), second))
    files = files.select(*stream, "__file", F.concat("record_type", suffix, F.lit(".json")).alias("__name"))
    named = sized_broadcast(parts.join(files, [*stream, "__file"]).select(
        *[F.col(c).alias(f"__{c}") for c in stream], F.col("__blk").alias("__block"), "__from", "__to", "__name"))
    at = ((F.col("site") == F.col("__site")) & (F.col("record_type") == F.col("__record_type"))
          & (F.col("__blk") == F.col("__block")) & F.col("seq").between(F.col("__from"), F.col("__to")))
    return stored.join(named, at, "left").select("site", F.col("__name").alias("file_name"), F.col("seq").alias("place"),
                                                 record.alias("record")), rows


def write_archive(records: DataFrame, out_dir: str, max_bytes: int = MAX_FILE_BYTES, compress: bool = False) -> str:
    """Write records as JSON Lines, ``<site>/<type>[_<epoch s>].json``, new files past ``max_bytes``.

    With ``compress`` each file is gzipped; ``max_bytes`` counts the bytes inside.
    """
    files, rows = _archive_files(records, max_bytes, LINES_PER_BLOCK)
    write_lines(files, out_dir, rows, compress, F.to_json("record"))
    return out_dir


def read_archive(spark: SparkSession, folder: str, payload: T.StructType) -> DataFrame:
    """All records of an archive with their read positions and the fields named by ``payload``."""
    lines = _numbered_lines(spark, folder, *_envelope(), F.from_json("text", payload).alias("content"))
    return lines.where("valid").select(
        "site", "record_type", "file_name", "suffix", "line", "seq", "record_id", "ts", "local_ts", "content.*")


def read_landed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed ``<site>/<Type>[_<epoch s>].json`` files, one row per line.

    Returns ``site``, ``record_type`` (the file name up to its first ``_`` or ``.json``),
    ``file_name``, ``suffix``, ``line`` (the line's number in its file, from 1), ``seq``
    (its place in the read order of its site and type), the record's ``record_id``,
    ``ts`` and ``local_ts``, the ``text``, and ``valid``: whether the text is JSON. Lines
    that are not keep their place. A gzipped file, ``.json.gz``, counts under the name of
    the file inside.
    """
    return _numbered_lines(spark, folder, *_envelope(), F.col("text"))


def _envelope() -> list[Column]:
    """The record's id and times, read from the ``text`` of its line."""
    named = {"record_id": "@id", "ts": "$timestamp", "local_ts": "$local_timestamp"}
    return [F.get_json_object("text", f"$['{key}']").try_cast("long").alias(name) for name, key in named.items()]


def _numbered_lines(spark: SparkSession, folder: str, *fields: Column) -> DataFrame:
    """The places of all lines as in :func:`read_landed_archive`, the ``fields`` and ``valid``.

    ``fields`` are made from ``text`` and ``valid``; nothing else of a line is stored.

    Spark may split a file anywhere. The rows of one split are numbered without gaps as
    they are read, and a table with one row per split adds the lines before it, so the
    result does not depend on the splits and the lines themselves are never sorted. What
    the path says about a file is also worked out once per split.
    """
    raw = spark.read.text(f"{folder.rstrip('/')}/*/*.json{{,{GZIPPED}}}").select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__start"), F.monotonically_increasing_id().alias("__row"),
        is_json(F.col("value")).alias("valid"))
    # Written once: row numbers must not be drawn anew between counting and joining.
    lines = materialise(raw.select("__path", "__start", "__row", *fields, "valid"), "landed-lines")
    parts = F.split("__path", "/")
    name = F.url_decode(F.replace(F.element_at(parts, -1), F.lit("+"), F.lit("%2B")))
    name = F.regexp_replace(name, r"\.json\.gz$", ".json")
    site = F.url_decode(F.replace(F.element_at(parts, -2), F.lit("+"), F.lit("%2B")))
    split = ["__path", "__start"]
    splits = lines.groupBy(*split).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n")).select(
        "*", site.alias("site"), F.regexp_extract(name, r"^(.*?)(_|\.json$)", 1).alias("record_type"),
        name.alias("file_name"))
    before = F.coalesce(F.sum("__n").over(Window.partitionBy("site", "file_name").orderBy(*split)
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = F.coalesce(F.sum("__n").over(Window.partitionBy("site", "record_type")
                                           .orderBy(file_rank(), "file_name", *split)
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select(*split, "site", "record_type", "file_name", file_suffix().alias("suffix"),
                           (before - F.col("__first") + 1).alias("__line"), (earlier - F.col("__first") + 1).alias("__seq"))
    return join_dimension(lines, splits, split).select(
        "site", "record_type", "file_name", "suffix", (F.col("__row") + F.col("__line")).alias("line"),
        (F.col("__row") + F.col("__seq")).alias("seq"), *lines.columns[3:])


def landed_archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read positions of all landed lines; those that are not JSON go to a rejects table."""
    record_id, *_ = _envelope()
    lines = _numbered_lines(spark, folder, record_id, F.when(~F.col("valid"), F.col("text")).alias("text"))
    (lines.where(~F.col("valid")).select("site", "file_name", "line", "text")
     .write.mode("errorifexists").parquet(scratch_dir(spark, "rejected-lines")))
    return lines.where("valid").select("site", "record_type", "file_name", "suffix", "line", "seq", "record_id")


def run_archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read positions of every archive row."""
    return archive_scan(spark, root)


def run_archive_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the client stats archive as gzipped JSON Lines files and read it back."""
    table = read_table(spark, root, "client_stats")
    rows = with_seq(with_record_type(table, "client_stats"))
    payload = T.StructType([f for f in table.schema if f.name not in ENVELOPE])
    return read_archive(spark, write_archive(rows, scratch_dir(spark, "archive"), compress=True), payload)


# ---------------------------------------------------------------- reference SQL

ARCHIVE_SCAN_SQL = """
WITH r AS (
  SELECT site, record_type, file_name, line_no, record_id FROM ap_records
  UNION ALL SELECT site, 'ClientDetails', file_name, line_no, record_id FROM client_details
  UNION ALL SELECT site, 'ClientStats', file_name, line_no, record_id FROM client_stats
  UNION ALL SELECT site, record_type, file_name, line_no, record_id FROM rf_records
  UNION ALL SELECT site, record_type, file_name, line_no, record_id FROM client_counts
), s AS (
  SELECT *, try_cast(nullif(regexp_extract(file_name, '_([0-9]+)\\.json$', 1), '') AS BIGINT)
    AS suffix FROM r
)
SELECT site, record_type, file_name, line_no, suffix, record_id,
       row_number() OVER (PARTITION BY site, record_type
                          ORDER BY coalesce(suffix, 9223372036854775807), line_no, record_id) AS seq
FROM s
"""
