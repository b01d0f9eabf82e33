"""Fleet-wide view: per-AP distributions, sampling coverage and a representative AP.

* Two-level client statistics (per AP and timestamp, then the mean per AP) and
  mean RF ratios per AP, with histograms across APs.
* Sampling coverage per source table: how many distinct sample times each AP
  or radio has, the estimated sampling interval, and which APs are well
  sampled (at or above the 40% quantile) in every source.
* The busiest APs by mean client count, and the busiest one that is well
  sampled everywhere.

Quantiles are exact (``percentile``, linear interpolation) and are computed
with a map-side combined aggregate per (source, site); the per-key counts are
distinct-count aggregates. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.operators.align import write_results
from airtrace.operators.dimension import join_dimension, materialise
from airtrace.operators.histogram import histogram, histogram_sql
from airtrace.plans.profile import ALL_WLANS, NAMED_COUNTS_SQL, NAMED_RF_SQL, RATIO_COUNTERS, rf_ratios
from airtrace.plans.warehouse import (CLIENT_STATS_PLACED_SQL, ap_name_join, client_asof,
                                      latest_lookup, radio_name_join)
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table

# The (aggregate, column) pairs of the per-AP client statistics.
CLIENT_STAT_PAIRS = (
    ("count", "macAddress"), ("avg", "snr"), ("avg", "rssi"), ("avg", "dataRate"),
    ("avg", "packetsSent"), ("avg", "raPacketsDropped"), ("avg", "rtsRetries"),
    ("avg", "rxBytesDropped"), ("avg", "rxPacketsDropped"), ("avg", "txBytesDropped"),
    ("avg", "txPacketsDropped"), ("min", "rssi"), ("min", "snr"),
)
SOURCES = ("RFCounters", "RFStats", "ClientTraffics", "ClientCounts", "ClientStats")
INTERVAL_QUANTILE = 0.01
WELL_SAMPLED_QUANTILE = 0.4
SHORTLIST = 200


class FleetInputs:
    """The named and placed rows every fleet job starts from."""

    def __init__(self, spark: SparkSession, root: str):
        lookup = latest_lookup(read_table(spark, root, "ap_records"))
        self.named_counts = ap_name_join(read_table(spark, root, "client_counts"), lookup)
        self.named_rf = radio_name_join(read_table(spark, root, "rf_records"), lookup)
        self.placed = client_asof(read_table(spark, root, "client_stats"),
                                  read_table(spark, root, "client_details"))


def _stat_expr(func: str, column: str):
    if func == "count":
        return F.count(F.lit(1)) if column == "macAddress" else F.count(column)
    return F.call_function(func, F.col(column))


def fleet_client_stats(placed: DataFrame, pairs=CLIENT_STAT_PAIRS) -> DataFrame:
    """Per AP, the unweighted mean over timestamps of per-timestamp statistics.

    ``count`` of macAddress counts rows. A NULL AP is a group of its own.
    Long form: (site, apName, stat, value).
    """
    names = [f"{f}_{c}" for f, c in pairs]
    level_one = placed.groupBy("site", "apName", "ts").agg(
        *[_stat_expr(f, c).cast("double").alias(n) for (f, c), n in zip(pairs, names)])
    level_two = level_one.groupBy("site", "apName").agg(*[F.avg(n).alias(n) for n in names])
    return level_two.unpivot(["site", "apName"], names, "stat", "value")


def fleet_rf_ratios(named_rf: DataFrame) -> DataFrame:
    """Per AP, the mean over timestamps of each RF ratio (a mean of ratios)."""
    ratios = rf_ratios(named_rf, keep_null_ap=True)
    names = [f"norm_{c}" for c in RATIO_COUNTERS]
    means = ratios.groupBy("site", "apName").agg(*[F.avg(n).alias(n) for n in names])
    return means.unpivot(["site", "apName"], names, "ratio", "value")


def sample_sources(inputs: FleetInputs) -> DataFrame:
    """(source, site, apName, slotId, ts) rows of the five sampled sources."""
    rf = inputs.named_rf.select(F.col("record_type").alias("source"), "site", "apName",
                                "slotId", "ts")
    counts = (inputs.named_counts.where(F.col("wlan") == ALL_WLANS)
              .select(F.col("record_type").alias("source"), "site", "apName",
                      F.lit(None).cast("long").alias("slotId"), "ts"))
    stats = inputs.placed.select(F.lit("ClientStats").alias("source"), "site", "apName",
                                 F.lit(None).cast("long").alias("slotId"), "ts")
    return rf.unionByName(counts).unionByName(stats)


def sample_counts(rows: DataFrame) -> DataFrame:
    """Per (source, site, apName, slotId): distinct sample times ``n``, and the
    time span of the whole source and site (NULL-AP rows included).

    The per-key counts (one row per source and AP or radio) are written
    once; the span is an aggregate of their minima and maxima with one row
    per source and site, joined back as a small dimension, so no task ever
    holds all keys of a source and the sampled rows are read once.
    """
    per_key = materialise(rows.groupBy("source", "site", "apName", "slotId").agg(
        F.count_distinct("ts").alias("n"), F.min("ts").alias("__lo"), F.max("ts").alias("__hi")),
        "sample-counts")
    spans = per_key.groupBy("source", "site").agg(
        (F.max("__hi") - F.min("__lo")).alias("span_ms"))
    kept = per_key.where(F.col("apName").isNotNull())
    return join_dimension(kept, spans, ["source", "site"], "inner").select(
        "source", "site", "apName", "slotId", "n", "span_ms")


def _with_quantile(counts: DataFrame, q: float) -> DataFrame:
    """Add the exact ``q`` quantile of ``n`` over each source and site's keys.

    ``percentile`` combines map-side: its state is a map from value to
    frequency, so the merge grows with the distinct counts, not the keys.
    """
    quantiles = counts.groupBy("source", "site").agg(F.percentile("n", q).alias("__q"))
    return join_dimension(counts, quantiles, ["source", "site"], "inner")


def sampling_interval(counts: DataFrame, q: float = INTERVAL_QUANTILE) -> DataFrame:
    """Estimated sampling interval in minutes, ``(span / 60000) / (n + 1)``,
    for keys sampled strictly more often than the ``q`` quantile."""
    kept = _with_quantile(counts, q).where(F.col("n") > F.col("__q"))
    return kept.select("source", "site", "apName", "slotId", "n",
                       ((F.col("span_ms") / F.lit(60000.0)) / (F.col("n") + F.lit(1.0)))
                       .alias("interval_min"))


def well_sampled(counts: DataFrame, q: float = WELL_SAMPLED_QUANTILE) -> DataFrame:
    """APs with a key at or above the ``q`` quantile of ``n`` in a source."""
    return (_with_quantile(counts, q).where(F.col("n") >= F.col("__q"))
            .select("source", "site", "apName").distinct())


def good_aps(passing: DataFrame, sources=SOURCES) -> DataFrame:
    """APs well sampled in every one of ``sources``."""
    return (passing.where(F.col("source").isin(*sources))
            .groupBy("site", "apName").agg(F.count_distinct("source").alias("__k"))
            .where(F.col("__k") == len(sources)).select("site", "apName"))


def busiest_aps(named_counts: DataFrame, k: int = SHORTLIST) -> DataFrame:
    """Top ``k`` APs by mean all-WLAN client count, with mean authenticated count.

    Ties go by site, then AP name, NULL names last. The top-k is taken per
    partition and merged (``orderBy().limit()``); only ``k`` rows are ranked.
    """
    rows = named_counts.where((F.col("record_type") == "ClientCounts")
                              & (F.col("wlan") == ALL_WLANS))
    means = rows.groupBy("site", "apName").agg(F.avg("count").alias("cnt"),
                                                F.avg("authCount").alias("auth"))
    order = [F.col("cnt").desc_nulls_last(), F.col("site").asc_nulls_last(),
             F.col("apName").asc_nulls_last()]
    top = means.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "site", "apName", "cnt", "auth")


def pick_ap(shortlist: DataFrame, good: DataFrame) -> DataFrame:
    """The best-ranked shortlisted AP that is also good; no row if none is."""
    kept = shortlist.join(good, ["site", "apName"], "left_semi")
    return kept.orderBy("rank").limit(1).select("rank", "site", "apName", "cnt")


def column_histograms(client_stats: DataFrame, ratios: DataFrame, max_bins: int = 100) -> DataFrame:
    """Fleet histograms across APs of every per-AP statistic and RF ratio."""
    values = client_stats.select(F.col("stat").alias("measure"), "value").unionByName(
        ratios.select(F.col("ratio").alias("measure"), "value"))
    measures = [f"{f}_{c}" for f, c in CLIENT_STAT_PAIRS] + [f"norm_{c}" for c in RATIO_COUNTERS]
    return histogram(values, policy="fleet", max_bins=max_bins, measures=measures)


def coverage_histograms(intervals: DataFrame, max_bins: int = 100) -> DataFrame:
    """Per source, a histogram of the estimated sampling intervals."""
    return histogram(intervals.select(F.col("source").alias("measure"),
                                      F.col("interval_min").alias("value")),
                     policy="coverage", max_bins=max_bins, measures=SOURCES)


def fleet_tables(spark: SparkSession, root: str, reuse: bool = False) -> dict[str, DataFrame]:
    """Every fleet result: statistics, histograms, coverage and the chosen AP.

    With ``reuse`` the placed client rows, read by several tables, are written
    once as Parquet in the shared checkpoint folder (the per-key sample
    counts are always written once).
    """
    inputs = FleetInputs(spark, root)
    if reuse:
        inputs.placed = materialise(inputs.placed, "placed-client-stats")
    stats = fleet_client_stats(inputs.placed)
    ratios = fleet_rf_ratios(inputs.named_rf)
    counts = sample_counts(sample_sources(inputs))
    intervals = sampling_interval(counts)
    good = good_aps(well_sampled(counts))
    shortlist = busiest_aps(inputs.named_counts)
    return {
        "client_stats": stats, "rf_ratios": ratios,
        "histograms": column_histograms(stats, ratios),
        "sample_counts": counts, "sampling_interval": intervals,
        "coverage_histograms": coverage_histograms(intervals),
        "good_aps": good, "busiest_aps": shortlist, "pick_ap": pick_ap(shortlist, good),
    }


def fleet_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every fleet result table under ``out_dir``.

    Returns the stored histograms, fleet and coverage together, with the
    result table each row belongs to.
    """
    paths = write_results(fleet_tables(spark, root, reuse=True), out_dir)
    fleet = spark.read.parquet(paths["histograms"]).withColumn("table", F.lit("fleet"))
    cover = spark.read.parquet(paths["coverage_histograms"]).withColumn("table", F.lit("coverage"))
    return fleet.unionByName(cover).select("table", "measure", "bin", "lo", "hi", "count")


# ---------------------------------------------------------------- jobs

def run_fleet_client_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-AP means of the per-timestamp client statistics."""
    return fleet_client_stats(client_asof(read_table(spark, root, "client_stats"),
                                          read_table(spark, root, "client_details")))


def run_fleet_rf_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per-AP means of the RF failure ratios."""
    lookup = latest_lookup(read_table(spark, root, "ap_records"))
    return fleet_rf_ratios(radio_name_join(read_table(spark, root, "rf_records"), lookup))


def run_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sample times per source and AP or radio."""
    return sample_counts(sample_sources(FleetInputs(spark, root)))


def run_sampling_interval(spark: SparkSession, root: str) -> DataFrame:
    """Estimated sampling interval per source and AP or radio."""
    return sampling_interval(run_sample_counts(spark, root))


def run_well_sampled(spark: SparkSession, root: str) -> DataFrame:
    """APs well sampled in each source."""
    return well_sampled(run_sample_counts(spark, root))


def run_good_aps(spark: SparkSession, root: str) -> DataFrame:
    """APs well sampled in all five sources."""
    return good_aps(run_well_sampled(spark, root))


def run_busiest_aps(spark: SparkSession, root: str) -> DataFrame:
    """The 200 busiest APs by mean client count."""
    lookup = latest_lookup(read_table(spark, root, "ap_records"))
    return busiest_aps(ap_name_join(read_table(spark, root, "client_counts"), lookup))


def run_pick_ap(spark: SparkSession, root: str) -> DataFrame:
    """The busiest shortlisted AP that is well sampled everywhere."""
    inputs = FleetInputs(spark, root)
    good = good_aps(well_sampled(sample_counts(sample_sources(inputs))))
    return pick_ap(busiest_aps(inputs.named_counts), good)


def run_column_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histograms across APs of client statistics and RF ratios."""
    inputs = FleetInputs(spark, root)
    return column_histograms(fleet_client_stats(inputs.placed), fleet_rf_ratios(inputs.named_rf))


def run_fleet_report(spark: SparkSession, root: str) -> DataFrame:
    """All fleet result tables, written to a fresh folder."""
    return fleet_report(spark, root, scratch_dir(spark, "fleet-report"))


# ---------------------------------------------------------------- reference SQL

def _sql_stat(func, col):
    return "count(*)" if (func, col) == ("count", "macAddress") else f"{func}({col})"


FLEET_CLIENT_STATS_SQL = f"""
WITH l1 AS (
  SELECT site, apName, ts,
{", ".join(f"    CAST({_sql_stat(f, c)} AS DOUBLE) AS {f}_{c}" for f, c in CLIENT_STAT_PAIRS)}
  FROM ({CLIENT_STATS_PLACED_SQL}) GROUP BY site, apName, ts
), l2 AS (
  SELECT site, apName,
{", ".join(f"    avg({f}_{c}) AS {f}_{c}" for f, c in CLIENT_STAT_PAIRS)}
  FROM l1 GROUP BY site, apName
)
SELECT site, apName, stat, value
FROM l2 UNPIVOT INCLUDE NULLS (value FOR stat IN ({", ".join(f"{f}_{c}" for f, c in CLIENT_STAT_PAIRS)}))
"""

_RATIOS_ALL_SQL = f"""
SELECT site, apName, ts,
{", ".join(f'''  CASE WHEN sum({c}) IS NULL OR sum(txFrameCount) IS NULL THEN NULL
       ELSE sum({c})::DOUBLE / greatest(sum(txFrameCount), 1)::DOUBLE END AS norm_{c}'''
           for c in RATIO_COUNTERS)}
FROM ({NAMED_RF_SQL})
WHERE record_type = 'RFCounters'
GROUP BY site, apName, ts
"""

FLEET_RF_RATIOS_SQL = f"""
WITH m AS (
  SELECT site, apName, {", ".join(f"avg(norm_{c}) AS norm_{c}" for c in RATIO_COUNTERS)}
  FROM ({_RATIOS_ALL_SQL}) GROUP BY site, apName
)
SELECT site, apName, ratio, value
FROM m UNPIVOT INCLUDE NULLS (value FOR ratio IN ({", ".join(f"norm_{c}" for c in RATIO_COUNTERS)}))
"""

_SOURCES_SQL = f"""
SELECT record_type AS source, site, apName, slotId, ts FROM ({NAMED_RF_SQL})
UNION ALL
SELECT record_type, site, apName, NULL::BIGINT, ts FROM ({NAMED_COUNTS_SQL}) WHERE wlan = 'All'
UNION ALL
SELECT 'ClientStats', site, apName, NULL::BIGINT, ts FROM ({CLIENT_STATS_PLACED_SQL})
"""

SAMPLE_COUNTS_SQL = f"""
WITH src AS ({_SOURCES_SQL}),
spans AS (SELECT source, site, max(ts) - min(ts) AS span_ms FROM src GROUP BY source, site)
SELECT k.source, k.site, k.apName, k.slotId, k.n, s.span_ms
FROM (SELECT source, site, apName, slotId, count(DISTINCT ts) AS n FROM src
      WHERE apName IS NOT NULL GROUP BY source, site, apName, slotId) k
JOIN spans s USING (source, site)
"""

SAMPLING_INTERVAL_SQL = f"""
WITH c AS ({SAMPLE_COUNTS_SQL}),
q AS (SELECT source, site, quantile_cont(n, 0.01) AS q FROM c GROUP BY source, site)
SELECT c.source, c.site, c.apName, c.slotId, c.n, (c.span_ms / 60000.0) / (c.n + 1.0) AS interval_min
FROM c JOIN q USING (source, site) WHERE c.n > q.q
"""

WELL_SAMPLED_SQL = f"""
WITH c AS ({SAMPLE_COUNTS_SQL}),
q AS (SELECT source, site, quantile_cont(n, 0.4) AS q FROM c GROUP BY source, site)
SELECT DISTINCT c.source, c.site, c.apName FROM c JOIN q USING (source, site) WHERE c.n >= q.q
"""

GOOD_APS_SQL = f"""
SELECT site, apName FROM ({WELL_SAMPLED_SQL})
GROUP BY site, apName HAVING count(DISTINCT source) = 5
"""

BUSIEST_APS_SQL = f"""
WITH m AS (
  SELECT site, apName, avg("count") AS cnt, avg(authCount) AS auth
  FROM ({NAMED_COUNTS_SQL}) WHERE record_type = 'ClientCounts' AND wlan = 'All'
  GROUP BY site, apName
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC NULLS LAST, site ASC NULLS LAST,
                                        apName ASC NULLS LAST) AS INTEGER) AS "rank",
       site, apName, cnt, auth
FROM m ORDER BY "rank" LIMIT 200
"""

PICK_AP_SQL = f"""
SELECT b."rank", b.site, b.apName, b.cnt
FROM ({BUSIEST_APS_SQL}) b
WHERE (b.site, b.apName) IN (SELECT (site, apName) FROM ({GOOD_APS_SQL}))
ORDER BY b."rank" LIMIT 1
"""

COLUMN_HISTOGRAMS_SQL = histogram_sql(f"""
SELECT stat AS measure, value FROM ({FLEET_CLIENT_STATS_SQL})
UNION ALL SELECT ratio, value FROM ({FLEET_RF_RATIOS_SQL})
""", policy="fleet")
