"""Values of documents, snapshots, logs and reports, worked out by hand on made-up rows.

All command output, counters, addresses and pages are made up for the tests.
"""

from __future__ import annotations

import glob
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from airtrace.plans import commands, fleet, hierarchy, ingest, profile, roaming, traffic
from airtrace.sources.tables import read_table

CATALOG = "module string, symbol string, oid string, kind string, table_name string"
WALKS = "agent string, cycle long, root_oid string, pos long, ts long, oid string, value string"


def test_byte_series_files(spark, tmp_path):
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    packets = spark.createDataFrame([(at(10.2), "h", 1, 5), (at(10.9), "h", 1, 6), (at(12), "h", 1, 7)],
                                    "ts timestamp, ip string, port int, wire_len long")
    traffic.write_series(traffic.byte_series(packets), f"{tmp_path}/series")
    lines = [line.strip() for path in sorted(glob.glob(f"{tmp_path}/series/ip=h/port=1/*.csv")) for line in open(path)]
    assert lines == ["10,11", "11,0", "12,7"]


def test_quiet_spans_are_kept_as_ranges_until_written(spark, tmp_path):
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    packets = spark.createDataFrame([(at(3_599), "h", 1, 5), (at(3_601), "h", 1, 6), (at(90_000), "h", 1, 7)],
                                    "ts timestamp, ip string, port int, wire_len long")
    chunks = traffic.stored_chunks(traffic.series_chunks(packets))
    assert chunks.count() == 26 and chunks.selectExpr("sum(size(ranges))").first()[0] == 27
    traffic.write_series(chunks, f"{tmp_path}/series")
    lines = [line.strip() for path in sorted(glob.glob(f"{tmp_path}/series/ip=h/port=1/*.csv")) for line in open(path)]
    sums = {3_599: 5, 3_601: 6, 90_000: 7}
    assert lines == [f"{slot},{sums.get(slot, 0)}" for slot in range(3_599, 90_001)]


CLIENTS = """MAC Address        AP Name
-----------------  -------
02:00:00:00:00:01  ap-1
02:00:00:00:00:02  ap-2
"""
APS = """AP Name  Slots
-------  -----
ap-1     2
ap-2     3
"""


@pytest.fixture(scope="module")
def controller(spark):
    outputs = [("show ap summary", APS), ("show client summary", CLIENTS),
               ("show client detail 02:00:00:00:00:01", "State........ Run\nRates\n  Low........ 6"),
               ("show ap channel ap-1", "Channel........ 11"), ("show dhcp stats", "Offers........ 4")]
    rows = [(i, "wlc", 5, command, f"{command}\n{out}", None) for i, (command, out) in enumerate(outputs)]
    caps = spark.createDataFrame(rows, "capture_id long, controller string, cycle long, command string, output string, error string")
    good, classified = commands.parsed_lines(caps)
    keyed = commands.keyed_rows(commands.ruled_tables(classified), commands.summary_index())
    return caps, keyed, commands.details_map(commands.detail_items(good))


def test_summaries_with_their_details(controller):
    caps, keyed, details = controller
    got = {r.mac: (r.kind, r.summary, r.details) for r in commands.summary_detail(keyed, details, caps).collect()}
    assert got == {"02:00:00:00:00:01": ("client", {"AP Name": "ap-1"}, {"State": "Run", "Rates/Low": "6"}),
                   "02:00:00:00:00:02": ("client", {"AP Name": "ap-2"}, {})}
    aps = {r.apName: (r.summary, r.sections) for r in commands.ap_inventory(keyed, details, caps).collect()}
    assert aps == {"ap-1": ({"Slots": "2"}, {"channel": {"Channel": "11"}}), "ap-2": ({"Slots": "3"}, {})}


def test_controller_document(controller):
    caps, keyed, details = controller
    rows = commands.controller_snapshot(commands.ap_inventory(keyed, details, caps),
                                        commands.summary_detail(keyed, details, caps), details, caps).collect()
    assert [(r.controller, r.cycle) for r in rows] == [("wlc", 5)]
    doc = json.loads(rows[0].document)
    assert doc["ap_stats"]["ap-1"] == {"summary": {"Slots": "2"}, "sections": {"channel": {"Channel": "11"}}}
    assert doc["clnt_stats"]["02:00:00:00:00:01"]["details"] == {"State": "Run", "Rates/Low": "6"}
    assert doc["dhcp_stats"] == {"Offers": "4"} and "rogue_aps_stats" not in doc


def test_subtrees_as_documents(spark):
    schema = ("apName string, wlan string, baseRadioMac string, slotId long, clientMac string, depth int, record_type string, "
              "record_id long, ts long, site string, __file_rank long, line_no long")
    rows = [("A", None, "r", 0, "c", 4, "ClientStats", 2, 7_200_000, "s", 1, 9), ("A", None, "r", 0, "c", 4, "ClientStats", 1, 5, "s", 1, 3),
            ("A", None, "r", None, None, 2, "Radios", 3, 5, "s", 1, 1), ("A", None, None, None, None, 1, "AccessPointDetails", 4, 5, "s", 1, 1),
            ("A", "w", None, None, None, 2, "ClientCounts", 5, 5, "s", 1, 1)]
    records = spark.createDataFrame(rows, schema)
    got = hierarchy.hierarchy_select(records, depth=2).collect()
    assert [(r.apName, r.baseRadioMac) for r in got] == [("A", "r")]
    doc = json.loads(got[0].document)
    assert doc["path"] == {"apName": "A", "baseRadioMac": "r"}
    assert {t: [i["record_id"] for i in items] for t, items in doc["records"].items()} == {"ClientStats": [1, 2], "Radios": [3]}
    hours = hierarchy.hierarchy_select(records, depth=2, period_ms=3_600_000)
    assert sorted(r.period for r in hours.collect()) == [0, 2]


def test_indicator_stands_at_the_top_of_the_series(spark):
    placed = spark.createDataFrame([("s", "c", 1, "A", 10), ("s", "c", 2, None, 30), ("s", "c", 3, "B", 20), ("s", "d", 1, "B", 5)],
                                   "site string, clientMac string, ts long, apName string, snr long")
    got = {(r.clientMac, r.timestamp): (r.apName, r.indicator) for r in roaming.ap_indicator(placed).collect()}
    assert got == {("c", 1): ("A", 30), ("c", 2): (None, 30), ("c", 3): ("B", 30), ("d", 1): ("B", 5)}


def test_journey_follows_the_top_roamer(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    journey = roaming.run_client_journey(spark, root)
    top = roaming.run_top_roamers(spark, root).where("rank = 1").first()
    assert {(r.site, r.clientMac) for r in journey.select("site", "clientMac").distinct().collect()} == {(top.site, top.clientMac)}
    assert journey.where("timestamp <= start OR timestamp >= end").count() == 0
    # The client part of the journey is the profile of its stays.
    part = roaming.run_stay_profile(spark, root)
    assert part.count() > 0 and part.exceptAll(journey.where("clients IS NOT NULL").select(part.columns)).count() == 0


def test_fleet_report_is_the_histograms_of_its_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = fleet.run_fleet_report(spark, root)
    columns = ["measure", "bin", "lo", "hi", "count"]
    alone = fleet.run_column_histograms(spark, root).select(columns)
    assert report.where("table = 'fleet'").select(columns).exceptAll(alone).count() == 0
    sampled = {r.source: r["count"] for r in fleet.run_sampling_interval(spark, root).groupBy("source").count().collect()}
    counted = report.where("table = 'coverage'").groupBy("measure").agg(F.sum("count").alias("n")).collect()
    assert {r.measure: r.n for r in counted} == sampled


def test_rejected_pages_and_stamps(spark):
    def body(kind, payload):
        return json.dumps({"queryResponse": {"@type": kind, "@count": 1, "@first": 0, "@last": 0, "entity": [{"@dtoType": "x", "x": payload}]}})
    rows = [("s", "ClientStats", 61_500, None, 0, body("ClientStats", {"@id": 1, "collectionTime": 5})),
            ("s", "Radios", 61_500, None, 0, body("Radios", {"@id": 2, "collectionTime": 5})),
            ("s", "ClientDetails", 61_500, None, 0, body("ClientDetails", {"@id": 3, "updateTime": 6, "collectionTime": 5})),
            ("s", "Radios", 99_000, 61_500, 0, '{"queryResponse": ')]
    pages = spark.createDataFrame(rows, "site string, record_type string, poll_ts long, prev_poll_ts long, page_no int, body string")
    assert [tuple(r) for r in ingest.rejected_pages(pages).collect()] == [("s", "Radios", 99_000, 0, "invalid_json")]
    got = {r.record_id: (r.ts, r.local_ts) for r in ingest.emitted_records(ingest.kept_entities(pages)).collect()}
    assert got == {1: (5, 61_000), 2: (61_500, 61_000), 3: (6, 61_000)}


def test_ap_detail_rows_keep_every_row_of_an_ap(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tables = profile.profile_tables(spark, root)
    totals = tables["traffic"].groupBy("site", "apName", "timestamp").agg(F.sum("received").alias("received"))
    series = profile.run_ap_traffic_series(spark, root).select("site", "apName", "timestamp", "received")
    assert series.count() > 0 and series.exceptAll(totals).count() == totals.exceptAll(series).count() == 0
    clients = tables["client_stats"].groupBy("site", "apName", "timestamp").agg(F.count(F.lit(1)).alias("clients"))
    assert clients.exceptAll(tables["all_stats"].select(clients.columns)).count() == 0
    assert clients.agg(F.sum("clients")).first()[0] <= read_table(spark, root, "client_stats").count()
