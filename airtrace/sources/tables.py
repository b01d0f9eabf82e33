"""Landed input tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The five archive tables: the archive envelope followed by the payload.
ARCHIVE_TABLES = ("ap_records", "client_details", "client_stats", "rf_records", "client_counts")

# Record type of archive tables that hold a single type and have no
# record_type column of their own.
SINGLE_TYPE = {"client_details": "ClientDetails", "client_stats": "ClientStats"}

ENVELOPE = ("record_id", "site", "file_name", "line_no", "ts", "local_ts")

# Largest long, used to sort the current (unsuffixed) archive file last.
LAST_FILE = 9223372036854775807


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Path of a landed table for a stream, be it one file or a folder of part files.

    A streaming source takes a single file only through a pattern.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def with_record_type(df: DataFrame, table: str) -> DataFrame:
    """Add the record type of a single-type archive table."""
    if "record_type" in df.columns:
        return df
    return df.withColumn("record_type", F.lit(SINGLE_TYPE[table]))


def file_suffix(file_col: str = "file_name"):
    """Epoch-seconds suffix of ``<Type>_<epoch s>.json``; null for the current file."""
    raw = F.regexp_extract(F.col(file_col), r"_(\d+)\.json$", 1)
    return F.when(raw != "", raw.cast("long"))


def file_rank(file_col: str = "file_name"):
    """Sort key of an archive file: its suffix, with the current file last."""
    return F.coalesce(file_suffix(file_col), F.lit(LAST_FILE))


def read_position(file_col: str = "file_name", line_col: str = "line_no", id_col: str = "record_id"):
    """Read order of an archive row within its site and type, as a sortable struct.

    Different rows claiming the same file and line are ordered by record id.
    """
    return F.struct(file_rank(file_col).alias("file_rank"), F.col(line_col).alias("line_no"),
                    F.col(id_col).alias("record_id"))
