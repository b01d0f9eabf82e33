"""The entity tree: every loaded record filed under its key path.

The tree is AP -> WLAN for client tallies and AP -> radio -> slot -> client
for inventory, RF and client records. The main output is flat: one row per
record with its path columns, so a node is a group of rows rather than a
nested value that could outgrow one row. ``hierarchy_select`` nests subtrees
into JSON documents, one per subtree and time period, to keep each document
bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators.ordered import DEFAULT_BLOCK_MS, neighbour_values, row_ordinal, time_block
from airtrace.plans.warehouse import (CLIENT_STATS_PLACED_SQL, LATEST_LOOKUP_SQL, READ_RANK_SQL,
                                      ap_name_join, associations, client_asof, latest_lookup,
                                      radio_name_join, require_keys)
from airtrace.sources.archive import LINES_PER_BLOCK
from airtrace.sources.tables import file_rank, read_table

PATH = ("apName", "wlan", "baseRadioMac", "slotId", "clientMac")
RADIO_PATH = ("apName", "baseRadioMac", "slotId", "clientMac")


def _rows(df: DataFrame, depth: int, **path) -> DataFrame:
    cols = [(path[p] if p in path else F.lit(None)).cast("long" if p == "slotId" else "string")
            .alias(p) for p in PATH]
    return df.select(*cols, F.lit(depth).cast("int").alias("depth"), "record_type", "record_id",
                     "ts", "site", file_rank().alias("__file_rank"), "line_no")


def tree_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record kept by the loading rules, with its path, depth and read position."""
    ap_records = read_table(spark, root, "ap_records")
    lookup = latest_lookup(ap_records)
    of = ap_records.where
    aps = require_keys(of(F.col("record_type") == "AccessPointDetails"), "macAddress", "name")
    radio_details = require_keys(of(F.col("record_type") == "RadioDetails"),
                                 "apName", "baseRadioMac", "slotId")
    radios = require_keys(of(F.col("record_type") == "Radios"), "apName", "baseRadioMac")
    counts = ap_name_join(read_table(spark, root, "client_counts"), lookup)
    rf = radio_name_join(read_table(spark, root, "rf_records"), lookup)
    details = read_table(spark, root, "client_details")
    assoc = associations(details).withColumn("record_type", F.lit("ClientDetails"))
    placed = client_asof(read_table(spark, root, "client_stats"), details) \
        .withColumn("record_type", F.lit("ClientStats"))
    parts = [
        _rows(aps, 1, apName=F.col("name")),
        _rows(counts, 2, apName=F.col("apName"), wlan=F.col("wlan")),
        _rows(radio_details, 2, apName=F.col("apName"), baseRadioMac=F.col("baseRadioMac")),
        _rows(radios, 2, apName=F.col("apName"), baseRadioMac=F.col("baseRadioMac")),
        _rows(rf, 2, apName=F.col("apName"), baseRadioMac=F.col("baseRadioMac")),
        _rows(assoc, 4, apName=F.col("apName"), baseRadioMac=F.col("baseRadioMac"),
              slotId=F.col("slotId"), clientMac=F.col("clientMac")),
        _rows(placed, 4, apName=F.col("apName"), baseRadioMac=F.col("baseRadioMac"),
              slotId=F.col("slotId"), clientMac=F.col("clientMac")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hierarchy_nest(records: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Number each node's records of one type from 1 in read order.

    A node is its full path (NULL is an ordinary value). Read order is site,
    file, line; blocks are stretches of a file's lines, so a node holding a
    very active client is numbered in many tasks.
    """
    staged = records.withColumn("__blk", F.struct(
        "site", "__file_rank", F.floor(F.col("line_no") / F.lit(lines_per_block)).alias("part")))
    numbered = row_ordinal(staged, [*PATH, "depth", "record_type"], "__blk",
                           ["site", "__file_rank", "line_no", "record_id"], "ord")
    return numbered.select(*PATH, "depth", "record_type", "record_id", "ord")


def hierarchy_select(records: DataFrame, depth: int = 2, period_ms: int | None = None) -> DataFrame:
    """Each subtree at ``depth`` of the AP-radio-slot-client tree as JSON.

    A subtree holds the records at or below ``depth`` on its branch; records
    filed higher up or on the WLAN branch are left out. One document per
    subtree: ``{"path": {...}, "records": {type: [records in read order]}}``.

    With ``period_ms`` there is one document per subtree and period, which
    bounds a document where an AP's history is long.
    """
    if not 1 <= depth <= len(RADIO_PATH):
        raise ValueError(f"depth must be 1 to {len(RADIO_PATH)}")
    keys = list(RADIO_PATH[:depth])
    branch = records.where(F.col("wlan").isNull() & ~F.col("record_type").isin(
        "ClientCounts", "ClientTraffics"))
    below = branch.where(F.col("depth") >= _tree_depth(depth))
    period = []
    if period_ms is not None:
        below = below.withColumn("period", F.floor(F.col("ts") / period_ms).cast("long"))
        period = ["period"]
    item = F.struct(F.col("site"), F.col("__file_rank").alias("file_rank"), "line_no",
                    "record_id", "ts", *[c for c in RADIO_PATH[depth:]])
    per_type = below.groupBy(*keys, *period, "record_type").agg(
        F.sort_array(F.collect_list(item)).alias("items"))
    docs = per_type.groupBy(*keys, *period).agg(
        F.map_from_entries(F.collect_list(F.struct("record_type", "items"))).alias("records"))
    doc = F.to_json(F.struct(F.struct(*keys).alias("path"), *period, "records"),
                    {"ignoreNullFields": "false"})
    return docs.select(*keys, *period, doc.alias("document"))


def _tree_depth(depth: int) -> int:
    """Record depth of the radio-tree level ``depth`` (radio rows sit at 2, clients at 4)."""
    return {1: 1, 2: 2, 3: 4, 4: 4}[depth]


def key_timeline(details: DataFrame, stats: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Per client and record type, records in time order with minutes since the
    previous one; per client and site, the whole span in whole minutes."""
    def rows(df, t):
        return (df.where(F.col("macAddress").isNotNull())
                .select("site", F.col("macAddress").alias("key"), F.lit(t).alias("record_type"),
                        "record_id", "ts", file_rank().alias("__file_rank"), "line_no"))
    both = rows(details, "ClientDetails").unionByName(rows(stats, "ClientStats"))
    staged = both.withColumn("__blk", time_block("ts", block_ms))
    prev = neighbour_values(staged, ["site", "key", "record_type"], "__blk",
                            ["ts", "__file_rank", "line_no", "record_id"], ["ts"], "__prev")
    spans = both.groupBy("site", "key").agg(
        F.floor((F.max("ts") - F.min("ts")) / F.lit(60000)).cast("long").alias("span_min"))
    out = prev.join(spans, ["site", "key"])
    return out.select("site", "key", "record_type", "record_id", "ts",
                      ((F.col("ts") - F.col("__prev.ts")) / F.lit(60000.0)).alias("gap_min"),
                      "span_min")


# ---------------------------------------------------------------- jobs

def run_hierarchy_nest(spark: SparkSession, root: str) -> DataFrame:
    """The flat entity tree with per-node ordinals."""
    return hierarchy_nest(tree_records(spark, root))


def run_hierarchy_select(spark: SparkSession, root: str) -> DataFrame:
    """Every radio's subtree (depth 2) as one JSON document."""
    return hierarchy_select(tree_records(spark, root), depth=2)


def run_key_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per-client record timelines."""
    return key_timeline(read_table(spark, root, "client_details"),
                        read_table(spark, root, "client_stats"))


# ---------------------------------------------------------------- reference SQL

_TREE_SQL = f"""
WITH lookup AS ({LATEST_LOOKUP_SQL}),
recs AS (
  SELECT name AS apName, NULL::VARCHAR AS wlan, NULL::VARCHAR AS baseRadioMac,
         NULL::BIGINT AS slotId, NULL::VARCHAR AS clientMac, 1 AS depth, record_type, record_id,
         site, file_name, line_no
  FROM ap_records WHERE record_type = 'AccessPointDetails' AND macAddress IS NOT NULL
    AND name IS NOT NULL
  UNION ALL
  SELECT apName, NULL, baseRadioMac, NULL, NULL, 2, record_type, record_id, site, file_name, line_no
  FROM ap_records WHERE (record_type = 'RadioDetails' AND apName IS NOT NULL
    AND baseRadioMac IS NOT NULL AND slotId IS NOT NULL)
    OR (record_type = 'Radios' AND apName IS NOT NULL AND baseRadioMac IS NOT NULL)
  UNION ALL
  SELECT l.apName, c.subkey, NULL, NULL, NULL, 2, c.record_type, c.record_id, c.site, c.file_name,
         c.line_no
  FROM client_counts c LEFT JOIN lookup l ON l.kind = 'ap' AND l.site = c.site AND l.mac = c."key"
  WHERE c.type = 'ACCESSPOINT' AND c."key" IS NOT NULL AND c.subkey IS NOT NULL
  UNION ALL
  SELECT l.apName, NULL, r.macAddress, NULL, NULL, 2, r.record_type, r.record_id, r.site,
         r.file_name, r.line_no
  FROM rf_records r LEFT JOIN lookup l ON l.kind = 'radio' AND l.site = r.site
    AND l.mac = r.macAddress
  WHERE r.macAddress IS NOT NULL AND r.slotId IS NOT NULL
  UNION ALL
  SELECT apName, NULL, apMacAddress, apSlotId, macAddress, 4, 'ClientDetails', record_id, site,
         file_name, line_no
  FROM client_details WHERE apName IS NOT NULL AND apMacAddress IS NOT NULL
    AND apSlotId IS NOT NULL AND macAddress IS NOT NULL
  UNION ALL
  SELECT apName, NULL, baseRadioMac, slotId, clientMac, 4, 'ClientStats', record_id, site,
         file_name, line_no
  FROM ({CLIENT_STATS_PLACED_SQL})
)
SELECT * FROM recs
"""

HIERARCHY_NEST_SQL = f"""
SELECT apName, wlan, baseRadioMac, slotId, clientMac, CAST(depth AS INTEGER) AS depth, record_type,
       record_id,
       row_number() OVER (PARTITION BY apName, wlan, baseRadioMac, slotId, clientMac, depth,
                                       record_type
                          ORDER BY site, {READ_RANK_SQL}, line_no, record_id) AS ord
FROM ({_TREE_SQL})
"""

KEY_TIMELINE_SQL = f"""
WITH r AS (
  SELECT site, macAddress AS "key", 'ClientDetails' AS record_type, record_id, ts, file_name,
         line_no FROM client_details WHERE macAddress IS NOT NULL
  UNION ALL
  SELECT site, macAddress, 'ClientStats', record_id, ts, file_name, line_no
  FROM client_stats WHERE macAddress IS NOT NULL
)
SELECT site, "key", record_type, record_id, ts,
       (ts - lag(ts) OVER (PARTITION BY site, "key", record_type
                           ORDER BY ts, {READ_RANK_SQL}, line_no, record_id)) / 60000.0 AS gap_min,
       CAST(floor((max(ts) OVER (PARTITION BY site, "key") - min(ts) OVER (PARTITION BY site, "key"))
                  / 60000) AS BIGINT) AS span_min
FROM r
"""
