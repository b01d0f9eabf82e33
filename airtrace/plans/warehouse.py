"""From archive records to nine correlated, typed tables.

The archive holds AP and radio inventory, client associations, client radio
measures, radio counters and client tallies. Loading it means: drop records
that lack their keys, name the AP behind every AP MAC and radio MAC (the name
read last wins), and place every client measurement on the radio the client
was associated with at that moment (a backward as-of join).

Plan shape: the two name lookups are aggregates with one row per MAC and are
broadcast after a size check; the as-of join is one sort per (client, hour)
block, so a very active client does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators.asof import asof_backward
from airtrace.operators.dimension import join_dimension
from airtrace.operators.ordered import DEFAULT_BLOCK_MS
from airtrace.session import scratch_dir
from airtrace.sources.tables import file_rank, read_position, read_table

CLIENT_MEASURES = ("rssi", "snr", "dataRate", "packetsSent", "dataRetries", "raPacketsDropped",
                   "rtsRetries", "rxBytesDropped", "rxPacketsDropped", "txBytesDropped",
                   "txPacketsDropped")
RF_COUNTERS = ("txFrameCount", "ackFailureCount", "fcsErrorCount", "failedCount",
               "rtsFailureCount", "rtsSuccessCount", "retryCount")
RF_STATS = ("txUtilization", "rxUtilization", "channelUtilization", "poorCoverageClients")
COUNT_MEASURES = ("count", "authCount")
TRAFFIC_MEASURES = ("received", "sent", "throughput")

# The scope type of AP-level counts and traffic, compared as exact text.
AP_SCOPE = "ACCESSPOINT"


def require_keys(df: DataFrame, *keys) -> DataFrame:
    """Keep rows whose key columns (names or Columns) are all non-null.

    Zero and the empty string are present values; nothing is trimmed.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) if isinstance(k, str) else k).isNotNull()
    return df.where(cond)


def associations(details: DataFrame) -> DataFrame:
    """Client association rows with all four keys, renamed to radio terms.

    ``baseRadioMac`` is the AP radio MAC, ``slotId`` the radio slot and
    ``clientMac`` the client. The remaining payload columns pass through.
    """
    kept = require_keys(details, "apName", "apMacAddress", "apSlotId", "macAddress")
    return (kept.withColumn("baseRadioMac", F.col("apMacAddress"))
            .withColumn("slotId", F.col("apSlotId"))
            .withColumn("clientMac", F.col("macAddress")))


def ap_scope_keys(counts: DataFrame) -> DataFrame:
    """AP-scoped counts and traffic rows: ``apMac`` = key, ``wlan`` = subkey."""
    kept = require_keys(counts.where(F.col("type") == AP_SCOPE), "key", "subkey")
    return kept.withColumn("apMac", F.col("key")).withColumn("wlan", F.col("subkey"))


def latest_lookup(ap_records: DataFrame) -> DataFrame:
    """One AP name per (site, kind, mac), the one read last whatever its time.

    kind ``ap`` maps AP MACs (AccessPointDetails), kind ``radio`` maps radio
    MACs (RadioDetails). A single aggregate with map-side combine.
    """
    aps = (require_keys(ap_records.where(F.col("record_type") == "AccessPointDetails"),
                        "macAddress", "name")
           .select("site", F.lit("ap").alias("kind"), F.col("macAddress").alias("mac"),
                   F.col("name").alias("apName"), read_position().alias("pos")))
    radios = (require_keys(ap_records.where(F.col("record_type") == "RadioDetails"),
                           "apName", "baseRadioMac", "slotId")
              .select("site", F.lit("radio").alias("kind"), F.col("baseRadioMac").alias("mac"),
                      "apName", read_position().alias("pos")))
    return (aps.unionByName(radios).groupBy("site", "kind", "mac")
            .agg(F.max_by("apName", "pos").alias("apName")))


def _names(lookup: DataFrame, kind: str, mac_col: str) -> DataFrame:
    return lookup.where(F.col("kind") == kind).select(
        "site", F.col("mac").alias(mac_col), "apName")


def ap_name_join(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """AP-scoped counts and traffic with the AP name of their AP MAC (left join)."""
    return join_dimension(ap_scope_keys(counts), _names(lookup, "ap", "apMac"),
                          ["site", "apMac"], "left")


def radio_name_join(rf: DataFrame, lookup: DataFrame) -> DataFrame:
    """RF counters and stats with the AP name of their radio MAC; the slot is not matched."""
    kept = require_keys(rf, "macAddress", "slotId").withColumn("baseRadioMac", F.col("macAddress"))
    return join_dimension(kept, _names(lookup, "radio", "baseRadioMac"),
                          ["site", "baseRadioMac"], "left")


def client_asof(stats: DataFrame, details: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Place each client stats row on the AP, radio and slot of the client's
    latest association at or before it (ties: the association read last).
    """
    left = stats.where(F.col("macAddress").isNotNull()).withColumn("clientMac", F.col("macAddress"))
    right = (associations(details)
             .select("site", "clientMac", "ts", "apName", "baseRadioMac", "slotId",
                     file_rank().alias("__file_rank"), "line_no", "record_id"))
    return asof_backward(left, right, ["site", "clientMac"], "ts", "ts",
                         ["apName", "baseRadioMac", "slotId"],
                         right_order=["__file_rank", "line_no", "record_id"], block_ms=block_ms)


# ---------------------------------------------------------------- tables

ENVELOPE_OUT = ("record_id", "site", "file_name", "line_no", "ts", "local_ts", "record_type")


def _table(df: DataFrame, record_type: str, columns) -> DataFrame:
    typed = df if "record_type" in df.columns else df.withColumn("record_type", F.lit(record_type))
    return typed.select(*ENVELOPE_OUT, *columns, F.col("ts").alias("timestamp"),
                        F.to_date(F.timestamp_millis(F.col("ts"))).alias("date"))


def warehouse_tables(spark: SparkSession, root: str,
                     block_ms: int = DEFAULT_BLOCK_MS) -> dict[str, DataFrame]:
    """The nine loaded tables, keyed by record type, each with ``timestamp`` and ``date``."""
    ap_records = read_table(spark, root, "ap_records")
    details = read_table(spark, root, "client_details")
    stats = read_table(spark, root, "client_stats")
    rf = read_table(spark, root, "rf_records")
    counts = read_table(spark, root, "client_counts")
    lookup = latest_lookup(ap_records)

    def of_type(df, t):
        return df.where(F.col("record_type") == t)

    named_counts = ap_name_join(counts, lookup)
    named_rf = radio_name_join(rf, lookup)
    scope_cols = ("type", "key", "subkey", "collectionTime")
    return {
        "AccessPointDetails": _table(
            require_keys(of_type(ap_records, "AccessPointDetails"), "macAddress", "name")
            .withColumn("apName", F.col("name")),
            "AccessPointDetails", ("macAddress", "name", "apName")),
        "RadioDetails": _table(
            require_keys(of_type(ap_records, "RadioDetails"), "apName", "baseRadioMac", "slotId"),
            "RadioDetails", ("apName", "baseRadioMac", "slotId")),
        "Radios": _table(
            require_keys(of_type(ap_records, "Radios"), "apName", "baseRadioMac"),
            "Radios", ("apName", "baseRadioMac")),
        "ClientCounts": _table(of_type(named_counts, "ClientCounts"), "ClientCounts",
                               (*scope_cols, *COUNT_MEASURES, "apName", "wlan")),
        "ClientTraffics": _table(of_type(named_counts, "ClientTraffics"), "ClientTraffics",
                                 (*scope_cols, *TRAFFIC_MEASURES, "apName", "wlan")),
        "RFCounters": _table(of_type(named_rf, "RFCounters"), "RFCounters",
                             ("macAddress", "slotId", "collectionTime", *RF_COUNTERS,
                              "apName", "baseRadioMac")),
        "RFStats": _table(of_type(named_rf, "RFStats"), "RFStats",
                          ("macAddress", "slotId", "collectionTime", *RF_STATS,
                           "apName", "baseRadioMac")),
        "ClientDetails": _table(associations(details), "ClientDetails",
                                ("macAddress", "apName", "apMacAddress", "apSlotId", "updateTime",
                                 "associationTime", "snr", "status", "baseRadioMac", "slotId",
                                 "clientMac")),
        "ClientStats": _table(client_asof(stats, details, block_ms), "ClientStats",
                              ("macAddress", "collectionTime", "status", *CLIENT_MEASURES,
                               "apName", "baseRadioMac", "slotId", "clientMac")),
    }


def load_warehouse(spark: SparkSession, root: str, out_dir: str,
                   block_ms: int = DEFAULT_BLOCK_MS) -> dict[str, str]:
    """Write the nine tables as date-partitioned Parquet under ``out_dir``.

    Every row is written (there is no batching that could hold rows back).
    The rebalance hint clusters rows by date before the write, so each task
    writes few dates; adaptive execution splits a heavy day over several
    tasks and merges light ones, which keeps files near the advisory size.
    Each table is then registered as a temporary view named by its record
    type, so it can be queried with ``spark.sql``. Returns name -> path.
    """
    paths = {}
    for name, table in warehouse_tables(spark, root, block_ms).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        table.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(name)
        paths[name] = path
    return paths


# ---------------------------------------------------------------- jobs

REQUIRE_KEYS_COLUMNS = ("record_id", "site", "file_name", "line_no", "ts", "apName",
                        "baseRadioMac", "slotId", "clientMac")
AP_SCOPE_COLUMNS = ("record_id", "site", "record_type", "ts", "apMac", "wlan", "count",
                    "authCount", "received", "sent", "throughput")
CLIENT_ASOF_COLUMNS = ("record_id", "site", "file_name", "line_no", "ts", "clientMac", "apName",
                       "baseRadioMac", "slotId")
WAREHOUSE_COLUMNS = ("record_id", "site", "file_name", "line_no", "timestamp", "clientMac",
                     "apName", "baseRadioMac", "slotId", "rssi", "snr", "dataRate",
                     "packetsSent", "dataRetries")


def run_require_keys(spark: SparkSession, root: str) -> DataFrame:
    """Client association rows that carry all four keys."""
    return associations(read_table(spark, root, "client_details")).select(*REQUIRE_KEYS_COLUMNS)


def run_ap_scope_keys(spark: SparkSession, root: str) -> DataFrame:
    """AP-scoped client counts and traffic rows."""
    return ap_scope_keys(read_table(spark, root, "client_counts")).select(*AP_SCOPE_COLUMNS)


def run_latest_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The AP name of every AP MAC and radio MAC, per site."""
    return latest_lookup(read_table(spark, root, "ap_records"))


def run_ap_name_join(spark: SparkSession, root: str) -> DataFrame:
    """AP-scoped counts and traffic named by AP MAC."""
    lookup = latest_lookup(read_table(spark, root, "ap_records"))
    return ap_name_join(read_table(spark, root, "client_counts"), lookup).select(
        "record_id", "site", "record_type", "ts", "apMac", "wlan", "apName")


def run_radio_name_join(spark: SparkSession, root: str) -> DataFrame:
    """RF counters and stats named by radio MAC."""
    lookup = latest_lookup(read_table(spark, root, "ap_records"))
    return radio_name_join(read_table(spark, root, "rf_records"), lookup).select(
        "record_id", "site", "record_type", "ts", "baseRadioMac", "slotId", "apName")


def run_client_asof(spark: SparkSession, root: str) -> DataFrame:
    """Client stats rows placed on their AP, radio and slot."""
    placed = client_asof(read_table(spark, root, "client_stats"),
                         read_table(spark, root, "client_details"))
    return placed.select(*CLIENT_ASOF_COLUMNS)


def run_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all nine tables into a fresh folder and return the stored client stats."""
    paths = load_warehouse(spark, root, scratch_dir(spark, "warehouse"))
    return spark.read.parquet(paths["ClientStats"]).select(*WAREHOUSE_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables, stating what the jobs return.

READ_RANK_SQL = ("coalesce(try_cast(nullif(regexp_extract(file_name, '_([0-9]+)\\.json$', 1), '')"
                 " AS BIGINT), 9223372036854775807)")

REQUIRE_KEYS_SQL = """
SELECT record_id, site, file_name, line_no, ts, apName, apMacAddress AS baseRadioMac,
       apSlotId AS slotId, macAddress AS clientMac
FROM client_details
WHERE apName IS NOT NULL AND apMacAddress IS NOT NULL AND apSlotId IS NOT NULL
  AND macAddress IS NOT NULL
"""

AP_SCOPE_KEYS_SQL = """
SELECT record_id, site, record_type, ts, "key" AS apMac, subkey AS wlan, "count", authCount,
       received, sent, throughput
FROM client_counts
WHERE type = 'ACCESSPOINT' AND "key" IS NOT NULL AND subkey IS NOT NULL
"""

LATEST_LOOKUP_SQL = f"""
WITH named AS (
  SELECT site, 'ap' AS kind, macAddress AS mac, name AS apName, {READ_RANK_SQL} AS fr, line_no,
         record_id
  FROM ap_records
  WHERE record_type = 'AccessPointDetails' AND macAddress IS NOT NULL AND name IS NOT NULL
  UNION ALL
  SELECT site, 'radio', baseRadioMac, apName, {READ_RANK_SQL}, line_no, record_id
  FROM ap_records
  WHERE record_type = 'RadioDetails' AND apName IS NOT NULL AND baseRadioMac IS NOT NULL
    AND slotId IS NOT NULL
)
SELECT site, kind, mac, arg_max(apName, (fr, line_no, record_id)) AS apName
FROM named GROUP BY site, kind, mac
"""

AP_NAME_JOIN_SQL = f"""
WITH lookup AS ({LATEST_LOOKUP_SQL})
SELECT c.record_id, c.site, c.record_type, c.ts, c."key" AS apMac, c.subkey AS wlan, l.apName
FROM client_counts c
LEFT JOIN lookup l ON l.kind = 'ap' AND l.site = c.site AND l.mac = c."key"
WHERE c.type = 'ACCESSPOINT' AND c."key" IS NOT NULL AND c.subkey IS NOT NULL
"""

RADIO_NAME_JOIN_SQL = f"""
WITH lookup AS ({LATEST_LOOKUP_SQL})
SELECT r.record_id, r.site, r.record_type, r.ts, r.macAddress AS baseRadioMac, r.slotId, l.apName
FROM rf_records r
LEFT JOIN lookup l ON l.kind = 'radio' AND l.site = r.site AND l.mac = r.macAddress
WHERE r.macAddress IS NOT NULL AND r.slotId IS NOT NULL
"""

CLIENT_ASOF_SQL = f"""
WITH d AS (
  SELECT site, macAddress AS clientMac, ts, apName, apMacAddress AS baseRadioMac,
         apSlotId AS slotId,
         row_number() OVER (PARTITION BY site, macAddress, ts
                            ORDER BY {READ_RANK_SQL} DESC, line_no DESC, record_id DESC) AS rn
  FROM client_details
  WHERE apName IS NOT NULL AND apMacAddress IS NOT NULL AND apSlotId IS NOT NULL
    AND macAddress IS NOT NULL
), last_read AS (SELECT * FROM d WHERE rn = 1)
SELECT s.record_id, s.site, s.file_name, s.line_no, s.ts, s.macAddress AS clientMac,
       a.apName, a.baseRadioMac, a.slotId
FROM (SELECT * FROM client_stats WHERE macAddress IS NOT NULL) s
ASOF LEFT JOIN last_read a
  ON s.site = a.site AND s.macAddress = a.clientMac AND s.ts >= a.ts
"""

CLIENT_STATS_PLACED_SQL = f"""
WITH d AS (
  SELECT site, macAddress AS clientMac, ts, apName, apMacAddress AS baseRadioMac,
         apSlotId AS slotId,
         row_number() OVER (PARTITION BY site, macAddress, ts
                            ORDER BY {READ_RANK_SQL} DESC, line_no DESC, record_id DESC) AS rn
  FROM client_details
  WHERE apName IS NOT NULL AND apMacAddress IS NOT NULL AND apSlotId IS NOT NULL
    AND macAddress IS NOT NULL
), last_read AS (SELECT * FROM d WHERE rn = 1)
SELECT s.*, s.macAddress AS clientMac, a.apName, a.baseRadioMac, a.slotId
FROM (SELECT * FROM client_stats WHERE macAddress IS NOT NULL) s
ASOF LEFT JOIN last_read a
  ON s.site = a.site AND s.macAddress = a.clientMac AND s.ts >= a.ts
"""

WAREHOUSE_LOAD_SQL = f"""
SELECT record_id, site, file_name, line_no, ts AS "timestamp", clientMac, apName, baseRadioMac,
       slotId, rssi, snr, dataRate, packetsSent, dataRetries
FROM ({CLIENT_STATS_PLACED_SQL})
"""
