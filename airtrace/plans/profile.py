"""Per-AP time series: client signal, RF failure ratios, RF load and client tallies.

Every job groups by (site, apName, timestamp), so one run profiles the whole
fleet and a single AP is just a filter. All aggregates combine map-side, so a
busy AP or timestamp never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.functions.measures import clamp_negative, guarded_ratio
from airtrace.operators.align import align_series, time_range, write_results
from airtrace.operators.dimension import join_dimension, materialise
from airtrace.operators.quantiles import interpolated_quantiles
from airtrace.plans.warehouse import (CLIENT_STATS_PLACED_SQL, LATEST_LOOKUP_SQL, ap_name_join, client_asof, latest_lookup, radio_name_join)
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table

RATIO_COUNTERS = ("ackFailureCount", "fcsErrorCount", "failedCount", "rtsFailureCount",
                  "rtsSuccessCount", "retryCount")
LOAD_COLUMNS = ("txUtilization", "rxUtilization", "channelUtilization", "poorCoverageClients")
CLIENT_SUMS = ("dataRate", "packetsSent", "raPacketsDropped", "rtsRetries", "rxBytesDropped",
               "rxPacketsDropped", "txBytesDropped", "txPacketsDropped")
KEYS = ("site", "apName", "timestamp")
OUTLIER_MEASURES = ("snr", "rssi", "norm_retryCount", "channelUtilization", "count")

# The WLAN scope that totals all WLANs of an AP.
ALL_WLANS = "All"


def ap_client_counts(named_counts: DataFrame) -> DataFrame:
    """Per AP and timestamp: clients and authenticated clients over all-WLAN rows."""
    rows = named_counts.where((F.col("record_type") == "ClientCounts")
                              & (F.col("wlan") == ALL_WLANS) & F.col("apName").isNotNull())
    return rows.groupBy("site", "apName", F.col("ts").alias("timestamp")).agg(
        F.sum("count").alias("count"), F.sum("authCount").alias("authCount"))


def rf_ratios(named_rf: DataFrame, keep_null_ap: bool = False) -> DataFrame:
    """Per AP and timestamp: each failure counter summed over radios, divided by
    the summed transmitted frames (at least 1). Counters are used as given."""
    rows = named_rf.where(F.col("record_type") == "RFCounters")
    if not keep_null_ap:
        rows = rows.where(F.col("apName").isNotNull())
    grouped = rows.groupBy("site", "apName", F.col("ts").alias("timestamp")).agg(
        F.sum("txFrameCount").alias("__tx"), *[F.sum(c).alias(f"__{c}") for c in RATIO_COUNTERS])
    return grouped.select(*KEYS, *[guarded_ratio(F.col(f"__{c}"), F.col("__tx")).alias(f"norm_{c}")
                                   for c in RATIO_COUNTERS])


def ap_rf_stats(named_rf: DataFrame) -> DataFrame:
    """Per AP and timestamp: radio load summed over radios, negatives clamped after summing."""
    rows = named_rf.where((F.col("record_type") == "RFStats") & F.col("apName").isNotNull())
    grouped = rows.groupBy("site", "apName", F.col("ts").alias("timestamp")).agg(
        *[F.sum(c).alias(c) for c in LOAD_COLUMNS])
    return grouped.select(*KEYS, *[clamp_negative(F.col(c)).alias(c) for c in LOAD_COLUMNS])


def ap_client_stats(placed: DataFrame) -> DataFrame:
    """Per AP and timestamp over client rows placed on it: mean SNR and RSSI,
    number of rows, and summed traffic measures."""
    rows = placed.where(F.col("apName").isNotNull())
    return rows.groupBy("site", "apName", F.col("ts").alias("timestamp")).agg(
        F.avg("snr").alias("snr"), F.avg("rssi").alias("rssi"), F.count(F.lit(1)).alias("clients"),
        *[F.sum(c).alias(c) for c in CLIENT_SUMS])


def ap_traffic_series(named_counts: DataFrame) -> DataFrame:
    """Per AP and timestamp: received, sent and throughput summed over the
    all-WLAN traffic rows of the AP (the traffic part of an AP profile)."""
    rows = named_counts.where((F.col("record_type") == "ClientTraffics")
                              & (F.col("wlan") == ALL_WLANS) & F.col("apName").isNotNull())
    return rows.groupBy("site", "apName", F.col("ts").alias("timestamp")).agg(
        F.sum("received").alias("received"), F.sum("sent").alias("sent"),
        F.sum("throughput").alias("throughput"))


def ap_traffic_rows(named_counts: DataFrame) -> DataFrame:
    """Raw all-WLAN traffic rows of every AP, every traffic column kept."""
    return named_counts.where((F.col("record_type") == "ClientTraffics")
                              & (F.col("wlan") == ALL_WLANS) & F.col("apName").isNotNull()) \
        .select("site", "apName", F.col("ts").alias("timestamp"), "record_id", "type", "key",
                "subkey", "collectionTime", "received", "sent", "throughput")


def ap_client_rows(placed: DataFrame) -> DataFrame:
    """Raw client stats rows of every AP: client MAC and ten measures."""
    return placed.where(F.col("apName").isNotNull()).select(
        "site", "apName", F.col("ts").alias("timestamp"), "record_id", "clientMac", "snr", "rssi",
        "dataRate", "packetsSent", "raPacketsDropped", "rtsRetries", "rxBytesDropped",
        "rxPacketsDropped", "txBytesDropped", "txPacketsDropped")


def profile_tables(spark: SparkSession, root: str, first: int | None = None,
                   last: int | None = None, reuse: bool = False) -> dict[str, DataFrame]:
    """The six profile tables for every AP over ``first < ts < last``.

    With ``reuse`` the placed client rows, which two tables read, are
    written once as Parquet in the shared checkpoint folder instead of
    repeating the as-of join for each table written; each table then reads
    only the columns it needs.
    """
    ap_records = read_table(spark, root, "ap_records")
    lookup = latest_lookup(ap_records)
    counts = time_range(read_table(spark, root, "client_counts"), "ts", first, last)
    rf = time_range(read_table(spark, root, "rf_records"), "ts", first, last)
    stats = time_range(read_table(spark, root, "client_stats"), "ts", first, last)
    details = read_table(spark, root, "client_details")
    named_counts = ap_name_join(counts, lookup)
    named_rf = radio_name_join(rf, lookup)
    placed = client_asof(stats, details)
    if reuse:
        placed = materialise(placed, "placed-client-stats")
    client_stats = ap_client_stats(placed)
    ratios = rf_ratios(named_rf)
    load = ap_rf_stats(named_rf)
    tallies = ap_client_counts(named_counts)
    all_stats = align_series([client_stats, ratios, load, tallies], KEYS)
    return {"rf_counters": ratios, "rf_stats": load, "client_counts": tallies,
            "traffic": ap_traffic_rows(named_counts), "client_stats": ap_client_rows(placed),
            "all_stats": all_stats}


PROFILE_COLUMNS = (*KEYS, "snr", "rssi", "clients", *CLIENT_SUMS,
                   *[f"norm_{c}" for c in RATIO_COUNTERS], *LOAD_COLUMNS, "count", "authCount")


def ap_profile(spark: SparkSession, root: str, out_dir: str, first: int | None = None,
               last: int | None = None) -> DataFrame:
    """Write the six profile tables under ``out_dir``; return the stored all-stats table."""
    paths = write_results(profile_tables(spark, root, first, last, reuse=True), out_dir)
    return spark.read.parquet(paths["all_stats"]).select(*PROFILE_COLUMNS)


def ap_outliers(profile: DataFrame) -> DataFrame:
    """Times at which a measure of an AP leaves that AP's own usual range.

    The range of each (site, AP, measure) reaches 1.5 times the distance between its
    quartiles beyond them; values on its edge are usual. ``profile`` holds one row per AP
    and timestamp.
    """
    values = materialise(
        profile.select(*KEYS, *[F.col(m).cast("double").alias(m) for m in OUTLIER_MEASURES])
        .unpivot(list(KEYS), list(OUTLIER_MEASURES), "measure", "value").where(F.col("value").isNotNull()),
        "profile-values")
    own = ["site", "apName", "measure"]
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    usual = interpolated_quantiles(values, own, "value", {"q1": 0.25, "q3": 0.75}).select(
        *own, (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    return (join_dimension(values, usual, own, "inner")
            .where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
            .select(*KEYS, "measure", "value", "low", "high"))


# ---------------------------------------------------------------- jobs

def _named_rf(spark, root):
    return radio_name_join(read_table(spark, root, "rf_records"),
                           latest_lookup(read_table(spark, root, "ap_records")))


def run_ap_traffic_series(spark: SparkSession, root: str) -> DataFrame:
    """All-WLAN traffic totals per AP and timestamp."""
    named = ap_name_join(read_table(spark, root, "client_counts"),
                         latest_lookup(read_table(spark, root, "ap_records")))
    return ap_traffic_series(named)


def run_ap_client_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clients and authenticated clients per AP and timestamp."""
    named = ap_name_join(read_table(spark, root, "client_counts"),
                         latest_lookup(read_table(spark, root, "ap_records")))
    return ap_client_counts(named)


def run_rf_ratios(spark: SparkSession, root: str) -> DataFrame:
    """RF failure ratios per AP and timestamp."""
    return rf_ratios(_named_rf(spark, root))


def run_ap_rf_stats(spark: SparkSession, root: str) -> DataFrame:
    """Radio load per AP and timestamp."""
    return ap_rf_stats(_named_rf(spark, root))


def run_ap_client_stats(spark: SparkSession, root: str) -> DataFrame:
    """Client signal and traffic per AP and timestamp."""
    return ap_client_stats(client_asof(read_table(spark, root, "client_stats"),
                                       read_table(spark, root, "client_details")))


def run_ap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every AP over the whole period; the six tables go to a fresh folder."""
    return ap_profile(spark, root, scratch_dir(spark, "ap-profile"))


def run_ap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Unusual values of every AP over the whole period."""
    return ap_outliers(profile_tables(spark, root)["all_stats"])


# ---------------------------------------------------------------- reference SQL

NAMED_COUNTS_SQL = f"""
SELECT c.*, c."key" AS apMac, c.subkey AS wlan, l.apName
FROM client_counts c
LEFT JOIN ({LATEST_LOOKUP_SQL}) l ON l.kind = 'ap' AND l.site = c.site AND l.mac = c."key"
WHERE c.type = 'ACCESSPOINT' AND c."key" IS NOT NULL AND c.subkey IS NOT NULL
"""

NAMED_RF_SQL = f"""
SELECT r.*, l.apName
FROM rf_records r
LEFT JOIN ({LATEST_LOOKUP_SQL}) l ON l.kind = 'radio' AND l.site = r.site AND l.mac = r.macAddress
WHERE r.macAddress IS NOT NULL AND r.slotId IS NOT NULL
"""

AP_CLIENT_COUNTS_SQL = f"""
SELECT site, apName, ts AS "timestamp", CAST(sum("count") AS BIGINT) AS "count",
       CAST(sum(authCount) AS BIGINT) AS authCount
FROM ({NAMED_COUNTS_SQL})
WHERE record_type = 'ClientCounts' AND wlan = 'All' AND apName IS NOT NULL
GROUP BY site, apName, ts
"""

AP_TRAFFIC_SERIES_SQL = f"""
SELECT site, apName, ts AS "timestamp", sum(received) AS received, sum(sent) AS sent,
       sum(throughput) AS throughput
FROM ({NAMED_COUNTS_SQL})
WHERE record_type = 'ClientTraffics' AND wlan = 'All' AND apName IS NOT NULL
GROUP BY site, apName, ts
"""

RF_RATIOS_SQL = f"""
SELECT site, apName, ts AS "timestamp",
{", ".join(f'''  CASE WHEN sum({c}) IS NULL OR sum(txFrameCount) IS NULL THEN NULL
       ELSE sum({c})::DOUBLE / greatest(sum(txFrameCount), 1)::DOUBLE END AS norm_{c}'''
           for c in RATIO_COUNTERS)}
FROM ({NAMED_RF_SQL})
WHERE record_type = 'RFCounters' AND apName IS NOT NULL
GROUP BY site, apName, ts
"""

AP_RF_STATS_SQL = f"""
SELECT site, apName, ts AS "timestamp",
{", ".join(f"  CAST(CASE WHEN sum({c}) < 0 THEN 0 ELSE sum({c}) END AS BIGINT) AS {c}"
           for c in LOAD_COLUMNS)}
FROM ({NAMED_RF_SQL})
WHERE record_type = 'RFStats' AND apName IS NOT NULL
GROUP BY site, apName, ts
"""

AP_CLIENT_STATS_SQL = f"""
SELECT site, apName, ts AS "timestamp", avg(snr) AS snr, avg(rssi) AS rssi,
       count(*) AS clients, sum(dataRate) AS dataRate,
{", ".join(f"  CAST(sum({c}) AS BIGINT) AS {c}" for c in CLIENT_SUMS[1:])}
FROM ({CLIENT_STATS_PLACED_SQL})
WHERE apName IS NOT NULL
GROUP BY site, apName, ts
"""

AP_PROFILE_SQL = f"""
SELECT {", ".join(PROFILE_COLUMNS[i] if i >= 3 else f'"{PROFILE_COLUMNS[i]}"' for i in range(len(PROFILE_COLUMNS)))}
FROM ({AP_CLIENT_STATS_SQL}) a
FULL JOIN ({RF_RATIOS_SQL}) b USING (site, apName, "timestamp")
FULL JOIN ({AP_RF_STATS_SQL}) c USING (site, apName, "timestamp")
FULL JOIN ({AP_CLIENT_COUNTS_SQL}) d USING (site, apName, "timestamp")
"""

AP_OUTLIERS_SQL = f"""
WITH v AS (
  UNPIVOT (SELECT site, apName, "timestamp", {", ".join(f'CAST("{m}" AS DOUBLE) AS "{m}"' for m in OUTLIER_MEASURES)}
           FROM ({AP_PROFILE_SQL}))
  ON {", ".join(f'"{m}"' for m in OUTLIER_MEASURES)} INTO NAME measure VALUE value
), q AS (
  SELECT site, apName, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL
), b AS (SELECT site, apName, measure, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT site, apName, "timestamp", measure, value, low, high
FROM v JOIN b USING (site, apName, measure) WHERE value < low OR value > high
"""
