"""Management traffic per monitored endpoint, from captured packet headers.

Packets are kept when they are IPv4 UDP and touch a monitored (address,
port); each is charged to its source endpoint if monitored, else to its
destination. The byte series has one row per endpoint and second from its
first to its last packet, zeros included. Until it is written the series is kept
as ranges: a slot with packets and the empty slots after it, gathered in chunks of
bounded length. Only these are shuffled and sorted, never the many empty slots, and
a long quiet span or a busy endpoint is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.operators.dimension import materialise_counted, sized_broadcast
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table

IPV4 = 2048
UDP = 17
SLOTS_PER_CHUNK = 3600
CHUNKS_PER_TASK = 500


def monitored_endpoints(agents: DataFrame) -> DataFrame:
    """Distinct (ip, port) pairs of the polled agents."""
    return agents.select("ip", "port").distinct()


def packet_filter(packets: DataFrame, endpoints: DataFrame) -> DataFrame:
    """IPv4 UDP packets whose source or destination is a monitored endpoint.

    Adds ``src_hit``; identical packets are all kept.
    """
    ends = sized_broadcast(endpoints.withColumn("__hit", F.lit(True)))
    udp = packets.where((F.col("ether_type") == IPV4) & (F.col("protocol") == UDP))
    src = ends.select(F.col("ip").alias("src_ip"), F.col("port").alias("src_port"),
                      F.col("__hit").alias("src_hit"))
    dst = ends.select(F.col("ip").alias("dst_ip"), F.col("port").alias("dst_port"),
                      F.col("__hit").alias("dst_hit"))
    tagged = udp.join(src, ["src_ip", "src_port"], "left").join(dst, ["dst_ip", "dst_port"], "left")
    kept = tagged.where(F.col("src_hit").isNotNull() | F.col("dst_hit").isNotNull())
    return kept.select("ts", "src_ip", "src_port", "dst_ip", "dst_port", "wire_len",
                       F.coalesce("src_hit", F.lit(False)).alias("src_hit"))


def endpoint_attribution(kept: DataFrame) -> DataFrame:
    """Charge each kept packet to its source if monitored, else its destination."""
    src = F.col("src_hit")
    return kept.select("ts", F.when(src, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("ip"),
                       F.when(src, F.col("src_port")).otherwise(F.col("dst_port")).alias("port"),
                       "wire_len")


def epoch_slot(ts: str = "ts", slot_seconds: int = 1):
    """Slot number: epoch seconds of ``ts`` floored to ``slot_seconds``."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(1_000_000 * slot_seconds)).cast("long")


def cut_ranges(ranges: DataFrame, chunk: int = SLOTS_PER_CHUNK) -> DataFrame:
    """Cut the ranges ``lo`` to ``hi`` where a chunk of slots ends."""
    parts = ranges.select("*", F.explode(F.sequence(
        F.floor(F.col("lo") / chunk).cast("long"), F.floor(F.col("hi") / chunk).cast("long"))).alias("__chunk"))
    first, last = F.col("__chunk") * chunk, F.col("__chunk") * chunk + (chunk - 1)
    return parts.withColumns({"lo": F.greatest("lo", first), "hi": F.least("hi", last)}).drop("__chunk")


def chunked_series(ranges: DataFrame, chunk: int = SLOTS_PER_CHUNK) -> DataFrame:
    """One row per endpoint and chunk with its ``ranges`` (lo, hi, bytes) in slot order.

    The bytes of a range are those of its first slot; its other slots are empty. Ranges given
    may overlap, but none may cross the end of a chunk. Those returned do not overlap, and
    bytes of ranges with the same first slot are added up.
    """
    keys = ["ip", "port", "chunk"]
    starts = (ranges.withColumn("chunk", F.floor(F.col("lo") / chunk).cast("long"))
              .groupBy(*keys, "lo").agg(F.max("hi").alias("hi"), F.sum("bytes").alias("bytes")))
    order = Window.partitionBy(*keys).orderBy("lo")
    last = F.least(F.max("hi").over(order), F.lead("lo").over(order) - 1)
    return (starts.select(*keys, F.struct("lo", last.alias("hi"), "bytes").alias("range"))
            .groupBy(*keys).agg(F.sort_array(F.collect_list("range")).alias("ranges")))


def series_chunks(attributed: DataFrame, slot_seconds: int = 1) -> DataFrame:
    """The byte series of each endpoint from its first to its last packet, as :func:`chunked_series`."""
    keys = ["ip", "port"]
    sums = (attributed.withColumn("lo", epoch_slot("ts", slot_seconds))
            .groupBy(*keys, "lo").agg(F.sum("wire_len").alias("bytes"))
            .select(*keys, "lo", F.col("lo").alias("hi"), "bytes"))
    spans = (attributed.groupBy(*keys).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
             .select(*keys, epoch_slot("first", slot_seconds).alias("lo"), epoch_slot("last", slot_seconds).alias("hi"),
                     F.lit(0).cast("long").alias("bytes")))
    return chunked_series(sums.unionAll(cut_ranges(spans)))


def slot_rows(chunks: DataFrame) -> DataFrame:
    """One row per endpoint and slot of a chunked series."""
    ranges = chunks.select("ip", "port", F.inline("ranges"))
    slots = ranges.select("ip", "port", "lo", "bytes", F.explode(F.sequence("lo", "hi")).alias("slot"))
    return slots.select("ip", "port", "slot", F.when(F.col("slot") == F.col("lo"), F.col("bytes"))
                        .otherwise(0).cast("long").alias("bytes"))


def byte_series(attributed: DataFrame, slot_seconds: int = 1) -> DataFrame:
    """Bytes per endpoint and slot, with zero rows between first and last packet."""
    return slot_rows(series_chunks(attributed, slot_seconds))


def stored_chunks(chunks: DataFrame) -> DataFrame:
    """The chunks of a series, written once and dealt to tasks in the order of endpoints and slots.

    The number of tasks follows from the number of chunks, so each makes a bounded number of slots.
    """
    stored, rows = materialise_counted(chunks, "byte-series")
    return stored.repartitionByRange(rows // CHUNKS_PER_TASK + 1, "ip", "port", "chunk")


def write_series(series: DataFrame, out_dir: str) -> str:
    """Headerless ``slot,bytes`` lines, one folder per endpoint, in slot order.

    Takes one row per slot, or stored chunks, whose slots are made in the task that writes
    them. Range partitioning gives a busy endpoint's long series to several tasks, each
    writing one consecutive stretch of slots.
    """
    dealt = slot_rows(series) if "ranges" in series.columns else series.repartitionByRange("ip", "port", "slot")
    (dealt.sortWithinPartitions("ip", "port", "slot")
     .write.mode("errorifexists").partitionBy("ip", "port").option("header", "false")
     .csv(out_dir))
    return out_dir


# ---------------------------------------------------------------- jobs

def _kept(spark, root):
    return packet_filter(read_table(spark, root, "packets"),
                         monitored_endpoints(read_table(spark, root, "agents")))


def run_packet_filter(spark: SparkSession, root: str) -> DataFrame:
    """Monitored IPv4 UDP packets."""
    return _kept(spark, root).drop("src_hit")


def run_endpoint_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Monitored packets charged to one endpoint each."""
    return endpoint_attribution(_kept(spark, root))


def run_byte_series(spark: SparkSession, root: str) -> DataFrame:
    """Dense one-second byte series per endpoint; also written as CSV per endpoint.

    The chunks of the series are written once, and both the CSV files and the
    result read that copy, so the packets are summed once.
    """
    chunks = stored_chunks(series_chunks(endpoint_attribution(_kept(spark, root))))
    write_series(chunks, scratch_dir(spark, "byte-series-csv"))
    return slot_rows(chunks)


# ---------------------------------------------------------------- reference SQL

PACKET_FILTER_SQL = """
WITH e AS (SELECT DISTINCT ip, port FROM agents)
SELECT p.ts, p.src_ip, p.src_port, p.dst_ip, p.dst_port, p.wire_len
FROM packets p
WHERE p.ether_type = 2048 AND p.protocol = 17
  AND ((p.src_ip, p.src_port) IN (SELECT (ip, port) FROM e)
       OR (p.dst_ip, p.dst_port) IN (SELECT (ip, port) FROM e))
"""

ENDPOINT_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT DISTINCT ip, port FROM agents),
k AS ({PACKET_FILTER_SQL})
SELECT ts,
       CASE WHEN (src_ip, src_port) IN (SELECT (ip, port) FROM e) THEN src_ip ELSE dst_ip END AS ip,
       CASE WHEN (src_ip, src_port) IN (SELECT (ip, port) FROM e) THEN src_port ELSE dst_port END
         AS port,
       wire_len
FROM k
"""

BYTE_SERIES_SQL = f"""
WITH a AS ({ENDPOINT_ATTRIBUTION_SQL}),
s AS (SELECT ip, port, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS slot,
             CAST(sum(wire_len) AS BIGINT) AS bytes FROM a GROUP BY ALL),
r AS (SELECT ip, port, min(slot) AS lo, max(slot) AS hi FROM s GROUP BY ip, port),
g AS (SELECT ip, port, unnest(generate_series(lo, hi)) AS slot FROM r)
SELECT g.ip, g.port, g.slot, coalesce(s.bytes, 0)::BIGINT AS bytes
FROM g LEFT JOIN s USING (ip, port, slot)
"""
