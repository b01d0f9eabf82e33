"""Prepare a document corpus for training: from raw texts to packed token sequences.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept. ``run`` writes every stage's result as Parquet and reads it back,
so a lost executor repeats a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import written
from airtrace.llm.line_windows import drop_repeated_windows
from airtrace.llm.near_duplicates import one_of_each
from airtrace.llm.packing import pack_documents
from airtrace.llm.passages import drop_repeated_passages
from airtrace.llm.quality import fit_quality, score_quality
from airtrace.sources.tables import read_table


OWN = "__quality"  # a column name that documents do not have


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below 0.7 for quality.

    Null and empty texts are scored as empty ones; repeated rows share their fate.
    """
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, into=OWN).where(F.col(OWN) >= 0.7).drop(OWN)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later repeats of three consecutive lines, in order of doc_id.

    Null texts and texts of fewer lines pass; every document stays, if with an empty text.
    """
    return drop_repeated_windows(docs, count_as=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; repeated rows are such a group."""
    return one_of_each(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes and more that a document of smaller doc_id holds.

    Null texts stay null; every document stays, if with an empty text.
    """
    # Other columns travel under names of their own, so that none is taken for a result of the cut.
    others = {c: f"__{c}" for c in docs.columns if c not in ("doc_id", "text")}
    cut = drop_repeated_passages(docs.withColumnsRenamed(others), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col(others.get(c, c))).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into sequences of up to 1024 tokens; a null or empty text is its end id."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("passage dedup", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
