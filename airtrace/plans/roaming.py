"""How clients move between APs, and what a move gains or costs.

Sessions are keyed by (client, AP, association start); stays and runs are
maximal stretches of consecutive sightings on one AP. All per-client scans
(previous session, run numbering, next stay) go through the blocked
operators in ``airtrace.operators.ordered``: the window runs per (client,
time block) and a small per-client table of blocks carries the state across
block edges, so the busiest client is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.functions import measures
from airtrace.operators.align import time_range, write_results
from airtrace.operators.histogram import histogram, histogram_sql
from airtrace.operators.ordered import (DEFAULT_BLOCK_MS, change_runs, neighbour_values,
                                        row_ordinal, time_block)
from airtrace.operators.align import align_series
from airtrace.plans.profile import (KEYS, ap_client_stats, ap_rf_stats, ap_traffic_series,
                                    rf_ratios)
from airtrace.plans.warehouse import (CLIENT_STATS_PLACED_SQL, READ_RANK_SQL, ap_name_join,
                                      associations, client_asof, latest_lookup, radio_name_join)
from airtrace.session import scratch_dir
from airtrace.sources.tables import file_rank, read_table

MAX_DURATION_MIN = 4320.0
MAX_GAP_MIN = 60.0
TOP_ROAMERS = 10
CLIENT = ("site", "clientMac")
# Runs are numbered densely, so blocks of this many runs are monotone in time.
RUNS_PER_BLOCK = 4096


def _ordered(df: DataFrame, block_ms: int) -> DataFrame:
    """Add read-order and block columns used to sort a client's rows."""
    return (df.withColumn("__file_rank", file_rank())
            .withColumn("__blk", time_block("ts", block_ms)))


ROW_ORDER = ("ts", "__file_rank", "line_no", "record_id")


# ---------------------------------------------------------------- sessions

def association_sessions(assoc: DataFrame, first: int | None = None,
                         last: int | None = None) -> DataFrame:
    """One session per (client, AP, association start) with last-seen time and mean SNR.

    A start of 0 (unknown) is replaced by the last-seen time after grouping.
    """
    rows = time_range(assoc, "ts", first, last)
    grouped = rows.groupBy("site", "clientMac", "apName", "associationTime").agg(
        F.max("ts").alias("seen"), F.avg("snr").alias("snr"))
    start = F.when(F.col("associationTime") == 0, F.col("seen")).otherwise(F.col("associationTime"))
    return grouped.select("site", "clientMac", "apName", "associationTime", start.alias("start"),
                          "seen", "snr")


def session_gaps(sessions: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Per session: ``duration_ms = seen - start`` and ``delta_ms = start - previous seen``,
    sessions ordered by last-seen time (then start, then AP) within each client."""
    staged = sessions.withColumn("__blk", time_block("seen", block_ms))
    prev = neighbour_values(staged, CLIENT, "__blk", ["seen", "associationTime", "apName"],
                            ["seen"], "__prev")
    return prev.select("site", "clientMac", "apName", "associationTime",
                       (F.col("seen") - F.col("start")).alias("duration_ms"),
                       (F.col("start") - F.col("__prev.seen")).alias("delta_ms"))


def client_mobility(gaps: DataFrame, max_duration_min: float = MAX_DURATION_MIN,
                    max_gap_min: float = MAX_GAP_MIN) -> DataFrame:
    """Per client: mean positive session length and gap in minutes, each NULL
    unless under its cut, and the number of sessions."""
    dur = F.avg(F.when(F.col("duration_ms") > 0, F.col("duration_ms") / F.lit(60000.0)))
    gap = F.avg(F.when(F.col("delta_ms") > 0, F.col("delta_ms") / F.lit(60000.0)))
    agg = gaps.groupBy(*CLIENT).agg(dur.alias("d"), gap.alias("g"),
                                    F.count(F.lit(1)).alias("sessions"))
    return agg.select(*CLIENT,
                      F.when(F.col("d") < max_duration_min, F.col("d")).alias("mean_duration_min"),
                      F.when(F.col("g") < max_gap_min, F.col("g")).alias("mean_gap_min"),
                      "sessions")


def mobility_histograms(mobility: DataFrame, max_bins: int = 100) -> DataFrame:
    """Histograms across clients of session length, gap and session count."""
    measures = ["mean_duration_min", "mean_gap_min", "sessions"]
    values = mobility.select(*CLIENT, *[F.col(m).cast("double") for m in measures]).unpivot(
        list(CLIENT), measures, "measure", "value")
    return histogram(values, policy="roaming", max_bins=max_bins, measures=measures)


def roaming_report(spark: SparkSession, root: str, out_dir: str,
                   max_gap_min: float = MAX_GAP_MIN) -> DataFrame:
    """Write one histogram table per mobility measure; return them together."""
    assoc = associations(read_table(spark, root, "client_details"))
    mobility = client_mobility(session_gaps(association_sessions(assoc)), max_gap_min=max_gap_min)
    hist = mobility_histograms(mobility)
    tables = {m: hist.where(F.col("measure") == m)
              for m in ("mean_duration_min", "mean_gap_min", "sessions")}
    paths = write_results(tables, out_dir)
    out = None
    for path in paths.values():
        part = spark.read.parquet(path)
        out = part if out is None else out.unionByName(part)
    return out.select("measure", "bin", "lo", "hi", "count")


# ---------------------------------------------------------------- roamers and stays

def top_roamers(assoc: DataFrame, k: int = TOP_ROAMERS) -> DataFrame:
    """The ``k`` clients seen on the most distinct APs (ties by site, then client)."""
    per_client = assoc.groupBy(*CLIENT).agg(F.count_distinct("apName").alias("aps"))
    order = [F.col("aps").desc(), F.col("site").asc_nulls_last(), F.col("clientMac").asc_nulls_last()]
    top = per_client.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *CLIENT, "aps")


def client_timeline(assoc: DataFrame, clients: DataFrame,
                    block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """The chosen clients' sightings, numbered from 1 by time then read order."""
    rows = _ordered(assoc.join(F.broadcast(clients.select(*CLIENT)), list(CLIENT), "left_semi"),
                    block_ms)
    numbered = row_ordinal(rows, CLIENT, "__blk", ROW_ORDER, "ord")
    return numbered.select("site", "clientMac", "ord", "ts", "apName")


def ap_stays(assoc: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Each client's stays: AP, start and end, ending at the first sighting elsewhere.

    The last stay is open (NULL end).
    """
    rows = _ordered(assoc, block_ms)
    runs = change_runs(rows, CLIENT, "__blk", ROW_ORDER, "apName", "stay")
    stays = runs.groupBy(*CLIENT, "stay").agg(F.first("apName").alias("apName"),
                                              F.min("ts").alias("start"))
    staged = stays.withColumn("__blk", time_block("start", block_ms))
    nxt = neighbour_values(staged, CLIENT, "__blk", ["stay"], ["start"], "__next", "next")
    return nxt.select("site", "clientMac", "stay", "apName", "start",
                      F.col("__next.start").alias("end"))


def roam_flows(stays: DataFrame) -> DataFrame:
    """How clients roam between each pair of APs, from :func:`ap_stays`.

    A roam is a pair of consecutive stays of one client. Per (site, from AP, to AP):
    ``roams``, distinct ``clients``, ``returns`` (roams back to the AP before the one
    left: A, B, A) and the mean length of the stay that ended, in minutes.
    """
    staged = stays.withColumn("__blk", F.floor(F.col("stay") / RUNS_PER_BLOCK).cast("long"))
    one = neighbour_values(staged, CLIENT, "__blk", ["stay"], ["apName"], "__before")
    one = one.withColumn("__before_ap", F.col("__before.apName"))
    both = neighbour_values(one, CLIENT, "__blk", ["stay"], ["apName", "start", "end", "__before_ap"], "__left")
    left = F.col("__left")
    roams = both.where(left.isNotNull()).select(
        "site", "clientMac", left["apName"].alias("from_ap"), F.col("apName").alias("to_ap"),
        F.coalesce(left["__before_ap"] == F.col("apName"), F.lit(False)).alias("back"),
        ((left["end"] - left["start"]) / F.lit(60000.0)).alias("minutes"))
    return roams.groupBy("site", "from_ap", "to_ap").agg(
        F.count(F.lit(1)).alias("roams"), F.count_distinct("clientMac").alias("clients"),
        F.count_if("back").alias("returns"), F.avg("minutes").alias("mean_stay_min"))


# ---------------------------------------------------------------- runs of stats rows

def ap_runs(placed: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Number each client's consecutive same-AP runs of placed stats rows.

    Returning to an AP starts a new run; a NULL AP is never equal, so each
    such row is a run of its own. All other columns pass through.
    """
    rows = _ordered(placed, block_ms)
    return change_runs(rows, CLIENT, "__blk", ROW_ORDER, "apName", "run") \
        .drop("__file_rank", "__blk")


def retry_rate():
    """``dataRetries / packetsSent`` per row; NULL on a zero or missing divisor."""
    return measures.retry_rate(F.col("dataRetries"), F.col("packetsSent"))


def run_means(runs: DataFrame) -> DataFrame:
    """Mean SNR, data rate and retry rate per client and run."""
    return runs.groupBy(*CLIENT, "run").agg(
        F.first("apName", ignorenulls=True).alias("apName"), F.avg("snr").alias("snr"),
        F.avg("dataRate").alias("dataRate"), F.avg(retry_rate()).alias("retry_rate"))


def roam_deltas(means: DataFrame) -> DataFrame:
    """Change of each run mean from the same client's previous run."""
    staged = means.withColumn("__blk", F.floor(F.col("run") / RUNS_PER_BLOCK).cast("long"))
    prev = neighbour_values(staged, CLIENT, "__blk", ["run"], ["snr", "dataRate", "retry_rate"],
                            "__prev")
    return prev.select("site", "clientMac", "run", "apName",
                       *[(F.col(c) - F.col(f"__prev.{c}")).alias(f"d_{c}")
                         for c in ("snr", "dataRate", "retry_rate")])


def roam_impact_histograms(deltas: DataFrame, max_bins: int = 100) -> DataFrame:
    """Histograms across roams of the change in SNR, data rate and retry rate."""
    measures = ["d_snr", "d_dataRate", "d_retry_rate"]
    values = deltas.unpivot(list(CLIENT) + ["run"], measures, "measure", "value")
    return histogram(values, policy="fleet", max_bins=max_bins, measures=measures)


# ---------------------------------------------------------------- stay profiles

def stay_profile(stays: DataFrame, profile: DataFrame, block_ms: int = 86_400_000) -> DataFrame:
    """For each stay, the visited AP's profile rows strictly inside it.

    An interval join done as an equi-join on (site, apName, day) with the
    range as a residual test: each stay is expanded to the days it covers
    (an open stay up to the last profile time), so no AP's rows are paired
    with every stay.
    """
    horizon = profile.agg(F.max("timestamp")).first()[0]
    bounded = stays.withColumn("__upto", F.coalesce(F.col("end"), F.lit(horizon).cast("long"),
                                                    F.col("start")))
    days = bounded.withColumn("__day", F.explode(F.sequence(
        F.floor(F.col("start") / block_ms).cast("long"),
        F.greatest(F.floor(F.col("__upto") / block_ms).cast("long"),
                   F.floor(F.col("start") / block_ms).cast("long")))))
    prof = profile.withColumn("__day", F.floor(F.col("timestamp") / block_ms).cast("long"))
    joined = days.join(prof, ["site", "apName", "__day"])
    inside = (F.col("timestamp") > F.col("start")) & (
        F.col("end").isNull() | (F.col("timestamp") < F.col("end")))
    return joined.where(inside).drop("__day", "__upto")


def top_roamer_stays(assoc: DataFrame, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Stays of the rank-1 top roamer."""
    first = top_roamers(assoc, 1).select(*CLIENT)
    return ap_stays(assoc.join(F.broadcast(first), list(CLIENT), "left_semi"), block_ms)


def ap_indicator(placed: DataFrame) -> DataFrame:
    """Per client stats timestamp, the AP the client was on (looking backward,
    as the as-of placement does) and the largest SNR of the client's series,
    the height at which to draw the AP marker."""
    per_ts = placed.groupBy(*CLIENT, F.col("ts").alias("timestamp")).agg(
        F.max_by("apName", F.struct(F.col("apName").isNotNull(), "apName")).alias("apName"),
        F.max("snr").alias("__top"))
    heights = per_ts.groupBy(*CLIENT).agg(F.max("__top").alias("indicator"))
    return per_ts.join(heights, list(CLIENT)).select(*CLIENT, "timestamp", "apName", "indicator")


def client_journey(spark: SparkSession, root: str, rank: int = 1,
                   block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Follow the ``rank``-th top roamer from AP to AP.

    One row per (stay, timestamp) strictly inside the stay, carrying the
    visited AP's client stats, RF ratios, RF load and traffic aligned on the
    timestamp; ``apName`` is the AP the client was on, so the rows also mark
    the client's position along the series.
    """
    assoc = _assoc(spark, root)
    chosen = top_roamers(assoc, rank).where(F.col("rank") == rank).select(*CLIENT)
    stays = ap_stays(assoc.join(F.broadcast(chosen), list(CLIENT), "left_semi"), block_ms)
    lookup = latest_lookup(read_table(spark, root, "ap_records"))
    named_rf = radio_name_join(read_table(spark, root, "rf_records"), lookup)
    named_counts = ap_name_join(read_table(spark, root, "client_counts"), lookup)
    series = align_series([ap_client_stats(_placed(spark, root)), rf_ratios(named_rf),
                           ap_rf_stats(named_rf), ap_traffic_series(named_counts)], KEYS)
    profiled = stay_profile(stays, series)
    measures = [c for c in series.columns if c not in KEYS]
    return profiled.select("site", "clientMac", "stay", "apName", "start", "end", "timestamp",
                           *measures)


# ---------------------------------------------------------------- jobs

def _assoc(spark, root):
    return associations(read_table(spark, root, "client_details"))


def _placed(spark, root):
    return client_asof(read_table(spark, root, "client_stats"),
                       read_table(spark, root, "client_details"))


def run_association_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Association sessions of every client."""
    return association_sessions(_assoc(spark, root))


def run_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Session durations and gaps of every client."""
    return session_gaps(association_sessions(_assoc(spark, root)))


def run_client_mobility(spark: SparkSession, root: str) -> DataFrame:
    """Mean session length, gap and session count per client."""
    return client_mobility(session_gaps(association_sessions(_assoc(spark, root))))


def run_roaming_report(spark: SparkSession, root: str) -> DataFrame:
    """Mobility histograms, one table each, written to a fresh folder."""
    return roaming_report(spark, root, scratch_dir(spark, "roaming-report"))


def run_top_roamers(spark: SparkSession, root: str) -> DataFrame:
    """The ten clients seen on the most APs."""
    return top_roamers(_assoc(spark, root))


def run_client_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The top roamers' sightings in time order."""
    assoc = _assoc(spark, root)
    return client_timeline(assoc, top_roamers(assoc))


def run_ap_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every client's AP stays."""
    return ap_stays(_assoc(spark, root))


def run_roam_flows(spark: SparkSession, root: str) -> DataFrame:
    """Roams between each pair of APs."""
    return roam_flows(ap_stays(_assoc(spark, root)))


def run_ap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Same-AP runs of every client's stats rows."""
    return ap_runs(_placed(spark, root)).select("record_id", "site", "clientMac", "ts", "apName",
                                                "run")


def run_run_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-run mean SNR, data rate and retry rate."""
    return run_means(ap_runs(_placed(spark, root)))


def run_roam_deltas(spark: SparkSession, root: str) -> DataFrame:
    """What each roam gained or cost."""
    return roam_deltas(run_means(ap_runs(_placed(spark, root))))


def run_roam_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of roam deltas."""
    return roam_impact_histograms(roam_deltas(run_means(ap_runs(_placed(spark, root)))))


def run_stay_profile(spark: SparkSession, root: str) -> DataFrame:
    """The top roamer's stays with the visited APs' client stats."""
    stays = top_roamer_stays(_assoc(spark, root))
    profile = ap_client_stats(_placed(spark, root))
    return stay_profile(stays, profile).select("stay", "site", "apName", "timestamp", "snr",
                                               "rssi", "clients", "packetsSent")


def run_client_journey(spark: SparkSession, root: str) -> DataFrame:
    """The top roamer's journey with each visited AP's profile."""
    return client_journey(spark, root)


def run_ap_indicator(spark: SparkSession, root: str) -> DataFrame:
    """AP markers for every client's stats series."""
    return ap_indicator(_placed(spark, root))


# ---------------------------------------------------------------- reference SQL

ASSOC_SQL = f"""
SELECT *, apMacAddress AS baseRadioMac, apSlotId AS slotId, macAddress AS clientMac,
       {READ_RANK_SQL} AS fr
FROM client_details
WHERE apName IS NOT NULL AND apMacAddress IS NOT NULL AND apSlotId IS NOT NULL
  AND macAddress IS NOT NULL
"""

ASSOCIATION_SESSIONS_SQL = f"""
SELECT site, clientMac, apName, associationTime,
       CASE WHEN associationTime = 0 THEN max(ts) ELSE associationTime END AS start,
       max(ts) AS seen, avg(snr) AS snr
FROM ({ASSOC_SQL}) GROUP BY site, clientMac, apName, associationTime
"""

SESSION_GAPS_SQL = f"""
SELECT site, clientMac, apName, associationTime, seen - start AS duration_ms,
       start - lag(seen) OVER (PARTITION BY site, clientMac
                               ORDER BY seen NULLS FIRST, associationTime NULLS FIRST,
                                        apName NULLS FIRST) AS delta_ms
FROM ({ASSOCIATION_SESSIONS_SQL})
"""

CLIENT_MOBILITY_SQL = f"""
WITH a AS (
  SELECT site, clientMac,
         avg(CASE WHEN duration_ms > 0 THEN duration_ms / 60000.0 END) AS d,
         avg(CASE WHEN delta_ms > 0 THEN delta_ms / 60000.0 END) AS g, count(*) AS sessions
  FROM ({SESSION_GAPS_SQL}) GROUP BY site, clientMac
)
SELECT site, clientMac, CASE WHEN d < 4320 THEN d END AS mean_duration_min,
       CASE WHEN g < 60 THEN g END AS mean_gap_min, sessions
FROM a
"""

TOP_ROAMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY aps DESC, site, clientMac) AS INTEGER) AS "rank",
       site, clientMac, aps
FROM (SELECT site, clientMac, count(DISTINCT apName) AS aps FROM ({ASSOC_SQL})
      GROUP BY site, clientMac)
ORDER BY "rank" LIMIT 10
"""

CLIENT_TIMELINE_SQL = f"""
SELECT site, clientMac,
       row_number() OVER (PARTITION BY site, clientMac ORDER BY ts, fr, line_no, record_id) AS ord,
       ts, apName
FROM ({ASSOC_SQL}) WHERE (site, clientMac) IN (SELECT (site, clientMac) FROM ({TOP_ROAMERS_SQL}))
"""

AP_STAYS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN lag(apName) OVER w IS DISTINCT FROM apName THEN 1 ELSE 0 END AS s
  FROM ({ASSOC_SQL}) WINDOW w AS (PARTITION BY site, clientMac ORDER BY ts, fr, line_no, record_id)
), r AS (
  SELECT *, sum(s) OVER (PARTITION BY site, clientMac ORDER BY ts, fr, line_no, record_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay
  FROM f
), g AS (
  SELECT site, clientMac, CAST(stay AS BIGINT) AS stay, any_value(apName) AS apName,
         min(ts) AS start
  FROM r GROUP BY site, clientMac, stay
)
SELECT site, clientMac, stay, apName, start,
       lead(start) OVER (PARTITION BY site, clientMac ORDER BY stay) AS "end"
FROM g
"""

ROAM_FLOWS_SQL = f"""
WITH s AS (
  SELECT *, lag(apName) OVER w AS from_ap, lag(apName, 2) OVER w AS before,
         (lag("end") OVER w - lag(start) OVER w) / 60000.0 AS minutes, lag(stay) OVER w AS previous
  FROM ({AP_STAYS_SQL}) WINDOW w AS (PARTITION BY site, clientMac ORDER BY stay)
)
SELECT site, from_ap, apName AS to_ap, count(*) AS roams, count(DISTINCT clientMac) AS clients,
       count(*) FILTER (before = apName) AS returns, avg(minutes) AS mean_stay_min
FROM s WHERE previous IS NOT NULL GROUP BY site, from_ap, apName
"""

_PLACED_ORDERED_SQL = f"""
SELECT *, {READ_RANK_SQL} AS fr FROM ({CLIENT_STATS_PLACED_SQL})
"""

_RUNS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN lag(apName) OVER w IS DISTINCT FROM apName OR apName IS NULL
                 THEN 1 ELSE 0 END AS s
  FROM ({_PLACED_ORDERED_SQL}) WINDOW w AS (PARTITION BY site, clientMac ORDER BY ts, fr, line_no, record_id)
)
SELECT *, CAST(sum(s) OVER (PARTITION BY site, clientMac ORDER BY ts, fr, line_no, record_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run
FROM f
"""

AP_RUNS_SQL = f"""
SELECT record_id, site, clientMac, ts, apName, run FROM ({_RUNS_SQL})
"""

RUN_MEANS_SQL = f"""
SELECT site, clientMac, run, any_value(apName) AS apName, avg(snr) AS snr,
       avg(dataRate) AS dataRate,
       avg(CASE WHEN packetsSent = 0 THEN NULL ELSE dataRetries::DOUBLE / packetsSent END)
         AS retry_rate
FROM ({_RUNS_SQL}) GROUP BY site, clientMac, run
"""

ROAM_DELTAS_SQL = f"""
SELECT site, clientMac, run, apName,
       snr - lag(snr) OVER w AS d_snr, dataRate - lag(dataRate) OVER w AS d_dataRate,
       retry_rate - lag(retry_rate) OVER w AS d_retry_rate
FROM ({RUN_MEANS_SQL}) WINDOW w AS (PARTITION BY site, clientMac ORDER BY run)
"""

STAY_PROFILE_SQL = f"""
WITH top1 AS (SELECT site, clientMac FROM ({TOP_ROAMERS_SQL}) WHERE "rank" = 1),
stays AS (SELECT * FROM ({AP_STAYS_SQL}) WHERE (site, clientMac) IN (SELECT (site, clientMac) FROM top1)),
prof AS (
  SELECT site, apName, ts AS "timestamp", avg(snr) AS snr, avg(rssi) AS rssi,
         count(*) AS clients, CAST(sum(packetsSent) AS BIGINT) AS packetsSent
  FROM ({CLIENT_STATS_PLACED_SQL}) WHERE apName IS NOT NULL GROUP BY site, apName, ts
)
SELECT s.stay, p.site, p.apName, p."timestamp", p.snr, p.rssi, p.clients, p.packetsSent
FROM stays s JOIN prof p ON p.site = s.site AND p.apName = s.apName
 AND p."timestamp" > s.start AND (s."end" IS NULL OR p."timestamp" < s."end")
"""

ROAMING_REPORT_SQL = histogram_sql(f"""
SELECT 'mean_duration_min' AS measure, mean_duration_min AS value FROM ({CLIENT_MOBILITY_SQL})
UNION ALL SELECT 'mean_gap_min', mean_gap_min FROM ({CLIENT_MOBILITY_SQL})
UNION ALL SELECT 'sessions', CAST(sessions AS DOUBLE) FROM ({CLIENT_MOBILITY_SQL})
""", policy="roaming")

ROAM_IMPACT_REPORT_SQL = histogram_sql(f"""
SELECT 'd_snr' AS measure, d_snr AS value FROM ({ROAM_DELTAS_SQL})
UNION ALL SELECT 'd_dataRate', d_dataRate FROM ({ROAM_DELTAS_SQL})
UNION ALL SELECT 'd_retry_rate', d_retry_rate FROM ({ROAM_DELTAS_SQL})
""", policy="fleet")
