"""Streams equal the batch jobs, whatever the file split, and across a restart."""

from __future__ import annotations

import random
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from airtrace.plans.ingest import emitted_records, kept_entities
from airtrace.plans.traffic import (byte_series, endpoint_attribution, monitored_endpoints,
                                    packet_filter)
from airtrace.sources.tables import read_table
from airtrace.streaming.ingest import choose_sightings, read_ingested, run_ingest
from airtrace.streaming.open_groups import OpenGroups
from airtrace.streaming.traffic import read_byte_stream, run_byte_stream
from oracle import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_equals_batch_across_restart(spark):
    root = data_root("sf0.001")
    pages = read_table(spark, root, "api_pages")
    cuts = pages.agg(F.percentile_approx("poll_ts", [0.33, 0.66])).first()[0]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    parts = [pages.where(F.col("poll_ts") < cuts[0]),
             pages.where((F.col("poll_ts") >= cuts[0]) & (F.col("poll_ts") < cuts[1])),
             pages.where(F.col("poll_ts") >= cuts[1])]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/step{i}")
    run_ingest(spark, f"{landing}/step*", f"{work}/ingest", max_files_per_trigger=1)
    parts[2].coalesce(1).write.parquet(f"{landing}/step2")
    archive = run_ingest(spark, f"{landing}/step*", f"{work}/ingest", max_files_per_trigger=1)
    streamed = read_ingested(spark, archive)
    assert _same(streamed, emitted_records(kept_entities(pages)))


def test_a_closing_run_without_new_files_hands_on_open_groups(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "site string, at long").write.parquet(f"{work}/in")
    groups = OpenGroups(spark.readStream.schema("site string, at long").parquet(f"{work}/in"), f"{work}/open", ["site"], "at")
    got = []
    for close_last, want in ((False, [("a", 1)]), (True, [("a", 2), ("b", 1)]), (True, [])):
        got.clear()
        groups.run(lambda rows, name: got.extend(map(tuple, rows.collect())), f"{work}/checkpoint", close_last)
        assert sorted(got) == want


def test_byte_stream_equals_batch(spark):
    root = data_root("sf0.001")
    packets = read_table(spark, root, "packets")
    agents = read_table(spark, root, "agents")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    cut = packets.agg(F.percentile_approx("ts", 0.5)).first()[0]
    packets.where(F.col("ts") < cut).coalesce(1).write.parquet(f"{landing}/a")
    packets.where(F.col("ts") >= cut).coalesce(1).write.parquet(f"{landing}/b")
    sink = run_byte_stream(spark, f"{landing}/*", agents, f"{work}/stream",
                           max_files_per_trigger=1)
    streamed = read_byte_stream(spark, sink)
    batch = byte_series(endpoint_attribution(packet_filter(packets, monitored_endpoints(agents))))
    assert streamed.count() == batch.count()
    assert _same(streamed.select("ip", "port", "slot", "bytes"), batch)


def test_ids_are_forgotten_once_they_suppress_nothing(spark):
    rng, last, sizes, chosen = random.Random(4), {}, [], []
    polls = [(t * 60_000, (t - 1) * 60_000 if t else None) for t in range(400) if t % 7]  # some polls are skipped
    polls = [(p, polls[i - 1][0] if i else None) for i, (p, _) in enumerate(polls)]
    # Each id is sighted on the polls of about a quarter of an hour, some again hours later.
    seen = [(i, poll, prev) for i in range(3_000) for poll, prev in polls
            if 0 <= poll - i * 7_500 < 900_000 or (i % 50 == 0 and 0 <= poll - i * 7_500 - 9_000_000 < 120_000)]
    for start in range(0, len(polls), 5):
        times = {p for p, _ in polls[start:start + 5]}
        batch = [r for r in seen if r[1] in times]
        rng.shuffle(batch)
        rows = pd.DataFrame(batch, columns=["record_id", "poll_ts", "prev_poll_ts"]).assign(page_no=0, pos=0)
        places = choose_sightings(rows, last, 600_000)
        chosen += list(map(tuple, rows.iloc[places][["record_id", "poll_ts"]].to_numpy().tolist()))
        sizes.append(len(last))
    want = {}
    for i, poll, prev in seen:  # the plain rule, nothing forgotten
        if i not in want or (prev is not None and want[i][-1] < prev - 600_000):
            want.setdefault(i, []).append(poll)
    assert sorted(chosen) == sorted((i, p) for i, ps in want.items() for p in ps)
    assert max(sizes[40:]) < 1.2 * max(sizes[10:40]) < 400


def test_byte_stream_sums_busy_slots_before_the_state(spark):
    agents = spark.createDataFrame([("a", "10.0.0.1", 161, 1)], "agent string, ip string, port int, seq long")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    busy = (spark.range(50_000).select(F.timestamp_seconds(F.lit(100) + F.col("id") % 2 * 3).alias("ts"), F.lit(2048).alias("ether_type"),
                                       F.lit(17).alias("protocol"), F.lit("10.0.0.1").alias("src_ip"), F.lit(161).alias("src_port"),
                                       F.lit("10.0.0.2").alias("dst_ip"), F.lit(9).alias("dst_port"), F.lit(10).cast("long").alias("wire_len")))
    busy.write.parquet(f"{work}/in")
    sink = run_byte_stream(spark, f"{work}/in", agents, f"{work}/out")
    assert spark.read.parquet(f"{work}/out/slots/b*").count() == 2
    got = sorted((r.slot, r.bytes) for r in read_byte_stream(spark, sink).collect())
    assert got == [(100, 250_000), (101, 0), (102, 0), (103, 250_000)]


def test_byte_stream_keeps_quiet_spans_as_ranges(spark):
    agents = spark.createDataFrame([("a", "10.0.0.1", 161, 1)], "agent string, ip string, port int, seq long")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The packet at 9,000 s lands late, in a gap that was filled before.
    for name, seconds in (("a", [7_000, 20_000]), ("b", [9_000, 20_000, 20_002])):
        (spark.createDataFrame([(s,) for s in seconds], "s long").coalesce(1)
         .selectExpr("timestamp_seconds(s) AS ts", "2048 AS ether_type", "17 AS protocol", "'10.0.0.1' AS src_ip",
                     "161 AS src_port", "'10.0.0.2' AS dst_ip", "9 AS dst_port", "10L AS wire_len")
         .write.parquet(f"{work}/in/{name}"))
        sink = run_byte_stream(spark, f"{work}/in/*", agents, f"{work}/out")
    assert spark.read.parquet(sink).count() < 20
    got = sorted((r.slot, r.bytes) for r in read_byte_stream(spark, sink).collect())
    sums = {7_000: 10, 9_000: 10, 20_000: 20, 20_002: 10}
    assert got == [(slot, sums.get(slot, 0)) for slot in range(7_000, 20_003)]
