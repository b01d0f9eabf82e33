"""Hand-worked cases for each operator, on small rows built here.

All names, MAC addresses, command outputs and numbers are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from airtrace.plans import commands, fleet, ingest, profile, roaming, traffic, warehouse

MIN = 60_000


def rows(spark, schema, data):
    return spark.createDataFrame(data, schema)


DETAILS = ("record_id long, site string, file_name string, line_no long, ts long, "
           "macAddress string, apName string, apMacAddress string, apSlotId long, "
           "associationTime long, snr long")
STATS = ("record_id long, site string, file_name string, line_no long, ts long, "
         "macAddress string, snr long, rssi long, dataRate double, packetsSent long, "
         "dataRetries long")


@pytest.mark.parametrize("block_ms", [7, 3_600_000])
def test_asof_takes_latest_at_or_before_with_read_order_ties(spark, block_ms):
    details = rows(spark, DETAILS, [
        (1, "s", "ClientDetails_1.json", 1, 10, "c", "A", "rA", 0, 0, 1),
        (2, "s", "ClientDetails_1.json", 2, 20, "c", "B", "rB", 0, 0, 1),
        (3, "s", "ClientDetails.json", 1, 20, "c", "C", "rC", 1, 0, 1),
    ])
    stats = rows(spark, STATS, [(i, "s", "ClientStats.json", i, t, "c", 1, 1, 1.0, 1, 1)
                                for i, t in enumerate([5, 10, 19, 20, 99])])
    got = warehouse.client_asof(stats, details, block_ms=block_ms).orderBy("ts").collect()
    assert [r.apName for r in got] == [None, "A", "A", "C", "C"]
    assert [r.slotId for r in got] == [None, 0, 0, 1, 1]


def test_lookup_takes_name_read_last(spark):
    aps = rows(spark, "record_id long, site string, file_name string, line_no long, ts long, "
                      "record_type string, macAddress string, name string, apName string, "
                      "baseRadioMac string, slotId long", [
        (1, "s", "AccessPointDetails_10.json", 1, 100, "AccessPointDetails", "m", "b", None, None, None),
        (2, "s", "AccessPointDetails_9.json", 1, 999, "AccessPointDetails", "m", "a", None, None, None),
        (3, "s", "AccessPointDetails.json", 1, 1, "AccessPointDetails", "m", "c", None, None, None),
    ])
    got = warehouse.latest_lookup(aps).collect()
    assert [(r.kind, r.mac, r.apName) for r in got] == [("ap", "m", "c")]


def test_rf_ratios_and_clamp(spark):
    rf = rows(spark, "site string, apName string, ts long, record_type string, txFrameCount long, "
                     "ackFailureCount long, fcsErrorCount long, failedCount long, "
                     "rtsFailureCount long, rtsSuccessCount long, retryCount long, "
                     "txUtilization long, rxUtilization long, channelUtilization long, "
                     "poorCoverageClients long", [
        ("s", "A", 1, "RFCounters", 6, 3, 0, 0, 0, 0, 3, None, None, None, None),
        ("s", "A", 1, "RFCounters", 6, 3, 0, 0, 0, 0, 3, None, None, None, None),
        ("s", "A", 2, "RFCounters", 0, 6, 0, 0, 0, 0, 6, None, None, None, None),
        ("s", "A", 3, "RFCounters", None, 1, 0, 0, 0, 0, 1, None, None, None, None),
        ("s", "A", 1, "RFStats", None, None, None, None, None, None, None, -5, -1, 1, 0),
        ("s", "A", 1, "RFStats", None, None, None, None, None, None, None, 3, 4, None, 0),
    ])
    ratios = {r.timestamp: r.norm_retryCount for r in profile.rf_ratios(rf).collect()}
    assert ratios == {1: 0.5, 2: 6.0, 3: None}
    load = profile.ap_rf_stats(rf).collect()[0]
    assert (load.txUtilization, load.rxUtilization, load.channelUtilization) == (0, 3, 1)


def test_fleet_mean_is_unweighted_over_timestamps(spark):
    placed = rows(spark, "site string, apName string, ts long, macAddress string, snr long, "
                         "rssi long, dataRate double, packetsSent long, raPacketsDropped long, "
                         "rtsRetries long, rxBytesDropped long, rxPacketsDropped long, "
                         "txBytesDropped long, txPacketsDropped long",
                  [("s", "A", 1, "c1", 10, -50, 1.0, 1, 0, 0, 0, 0, 0, 0),
                   ("s", "A", 1, "c2", 20, -60, 1.0, 1, 0, 0, 0, 0, 0, 0),
                   ("s", "A", 2, "c1", 60, -70, 1.0, 1, 0, 0, 0, 0, 0, 0)])
    got = {r.stat: r.value for r in fleet.fleet_client_stats(placed).collect()}
    assert got["avg_snr"] == 37.5
    assert got["count_macAddress"] == 1.5
    assert got["min_rssi"] == -65.0


def test_quantile_cuts_interpolate(spark):
    counts = rows(spark, "source string, site string, apName string, slotId long, n long, "
                         "span_ms long",
                  [("ClientStats", "s", f"ap{n}", None, n, 90 * MIN) for n in (1, 2, 4, 8, 16)])
    got = {r.n: r.interval_min for r in fleet.sampling_interval(counts).collect()}
    assert got == pytest.approx({2: 30.0, 4: 18.0, 8: 10.0, 16: 90 / 17})
    passing = sorted(r.apName for r in fleet.well_sampled(counts).collect())
    assert passing == ["ap16", "ap4", "ap8"]


def _assoc(spark, data):
    d = rows(spark, DETAILS, [(i, "s", "ClientDetails.json", i, ts, mac, ap, "r" + ap, 0, at, 10)
                              for i, (mac, ap, at, ts) in enumerate(data)])
    return warehouse.associations(d)


def test_sessions_gaps_and_mobility(spark):
    assoc = _assoc(spark, [("c", "A", 10 * MIN, 15 * MIN), ("c", "A", 10 * MIN, 20 * MIN),
                           ("c", "B", 25 * MIN, 45 * MIN), ("c", "C", 0, 50 * MIN)])
    gaps = roaming.session_gaps(roaming.association_sessions(assoc), block_ms=7 * MIN)
    got = {r.apName: (r.duration_ms, r.delta_ms) for r in gaps.collect()}
    assert got == {"A": (10 * MIN, None), "B": (20 * MIN, 5 * MIN), "C": (0, 5 * MIN)}
    mob = roaming.client_mobility(gaps).collect()[0]
    assert (mob.mean_duration_min, mob.mean_gap_min, mob.sessions) == (15.0, 5.0, 3)


def test_stays(spark):
    assoc = _assoc(spark, [("c", "A", 0, 1), ("c", "A", 0, 2), ("c", "B", 0, 5), ("c", "A", 0, 9)])
    got = roaming.ap_stays(assoc, block_ms=3).orderBy("stay").collect()
    assert [(r.apName, r.start, r.end) for r in got] == [("A", 1, 5), ("B", 5, 9), ("A", 9, None)]


@pytest.mark.parametrize("aps,runs", [(["A", "A", "B", "A"], [1, 1, 2, 3]),
                                      ([None, None, "A", "A"], [1, 2, 3, 3])])
def test_runs(spark, aps, runs):
    placed = rows(spark, "record_id long, site string, clientMac string, ts long, "
                         "file_name string, line_no long, apName string, snr long, "
                         "dataRate double, packetsSent long, dataRetries long",
                  [(i, "s", "c", i, "ClientStats.json", i, ap, 10 * (i + 1), 1.0, 4, i)
                   for i, ap in enumerate(aps)])
    got = roaming.ap_runs(placed, block_ms=2).orderBy("ts").collect()
    assert [r.run for r in got] == runs


def test_roam_deltas_stay_within_client(spark):
    placed = rows(spark, "record_id long, site string, clientMac string, ts long, "
                         "file_name string, line_no long, apName string, snr long, "
                         "dataRate double, packetsSent long, dataRetries long",
                  [(0, "s", "c", 0, "f", 0, "A", 10, 1.0, 0, 1),
                   (1, "s", "c", 1, "f", 1, "A", 20, 1.0, 4, 1),
                   (2, "s", "c", 2, "f", 2, "B", 40, 1.0, 4, 2),
                   (3, "s", "c", 3, "f", 3, "A", 30, 1.0, None, 1),
                   (4, "s", "d", 0, "f", 4, "Z", 99, 1.0, 1, 1)])
    means = roaming.run_means(roaming.ap_runs(placed))
    got = {(r.clientMac, r.run): r.d_snr for r in roaming.roam_deltas(means).collect()}
    assert got == {("c", 1): None, ("c", 2): 25.0, ("c", 3): -10.0, ("d", 1): None}
    rates = {(r.clientMac, r.run): r.retry_rate for r in means.collect()}
    assert rates[("c", 1)] == 0.25 and rates[("c", 3)] is None


def _ts(seconds):
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


PACKETS = ("ts timestamp, ether_type int, protocol int, src_ip string, src_port int, "
           "dst_ip string, dst_port int, wire_len long")


def test_byte_series_fills_gaps_and_attributes_once(spark):
    agents = rows(spark, "agent string, ip string, port int, seq long",
                  [("a1", "10.9.0.1", 161, 1), ("a2", "10.9.0.2", 161, 2)])
    packets = rows(spark, PACKETS, [
        (_ts(10.1), 2048, 17, "10.9.9.9", 5000, "10.9.0.1", 161, 100),
        (_ts(10.9), 2048, 17, "10.9.0.1", 161, "10.9.9.9", 5000, 50),
        (_ts(13.0), 2048, 17, "10.9.9.9", 5001, "10.9.0.1", 161, 70),
        (_ts(11.0), 2048, 17, "10.9.0.2", 161, "10.9.0.1", 161, 5),
        (_ts(11.0), 2048, 6, "10.9.9.9", 5001, "10.9.0.1", 161, 999),
        (_ts(11.0), 2054, None, None, None, None, None, 60),
    ])
    kept = traffic.packet_filter(packets, traffic.monitored_endpoints(agents))
    charged = traffic.endpoint_attribution(kept).collect()
    assert len(charged) == 4
    assert [(r.ip, r.wire_len) for r in charged if r.wire_len == 5] == [("10.9.0.2", 5)]
    series = traffic.byte_series(traffic.endpoint_attribution(kept))
    got = [(r.slot, r.bytes) for r in series.where(F.col("ip") == "10.9.0.1").orderBy("slot").collect()]
    assert got == [(10, 150), (11, 0), (12, 0), (13, 70)]


PAGES = "site string, record_type string, poll_ts long, prev_poll_ts long, page_no int, body string"


def _body(count, first, last, ids, rtype="ClientCounts"):
    ents = [{"@dtoType": "dto", "dto": {"@id": i, "collectionTime": 5}} for i in ids]
    return json.dumps({"queryResponse": {"@type": rtype, "@count": str(count),
                                         "@first": str(first), "@last": str(last),
                                         "entity": ents}})


def test_ttl_emits_after_expiry_only(spark):
    polls = [0, 60_000, 120_000, 180_000, 240_000]
    pages = rows(spark, PAGES, [("s", "ClientCounts", p, polls[i - 1] if i else None, 0,
                                 _body(1, 0, 0, [7])) for i, p in enumerate(polls)])
    got = ingest.ttl_decisions(ingest.unnest(ingest.parse_pages(pages)), window_ms=100_000)
    assert {r.poll_ts: r.emitted for r in got.collect()} == {
        0: True, 60_000: False, 120_000: False, 180_000: True, 240_000: False}


def test_page_audit_stops_at_changed_count(spark):
    pages = rows(spark, PAGES, [("s", "ClientCounts", 1, None, 0, _body(5, 0, 1, [1, 2])),
                                ("s", "ClientCounts", 1, None, 1, _body(6, 2, 3, [3, 4])),
                                ("s", "ClientCounts", 2, 1, 0, '{"queryResponse": {"@count": "1"'),
                                ("s", "ClientCounts", 3, 2, 0, _body(2, 0, 1, [1]))])
    got = {r.poll_ts: r for r in ingest.page_audit(pages).collect()}
    p1 = got[1]
    assert (p1.pages, p1.kept, p1.records, p1.first_count, p1.complete, p1.reason) == \
        (2, 1, 2, 5, False, "count_changed")
    assert (got[2].kept, got[2].first_count, got[2].reason) == (0, None, "invalid_json")
    assert got[3].reason == "size_mismatch"
    stats = {r.poll_ts: (r.returned, r.emitted, r.skipped) for r in ingest.poll_stats(pages).collect()}
    assert stats[1] == (2, 2, 0) and stats[2] == (0, 0, 0)


def test_unnest_reads_quoted_ids_and_payload(spark):
    body = json.dumps({"queryResponse": {"@type": "X", "@count": "2", "@first": "0", "@last": "1",
                                         "entity": [{"@dtoType": "a", "a": {"@id": "12", "k": [1]}},
                                                    {"@dtoType": "b", "c": {"@id": 3}}]}})
    pages = rows(spark, PAGES, [("s", "X", 1, None, 0, body)])
    got = ingest.unnest(ingest.parse_pages(pages)).orderBy("pos").collect()
    assert [r.record_id for r in got] == [12, None]
    assert json.loads(got[0].payload) == {"@id": "12", "k": [1]}
    assert got[1].payload is None


def test_conform_schema_types(spark):
    payloads = [{"i": 1, "f": 1, "b": True, "s": "x", "q": "1", "o": {"z": 1}},
                {"i": 2, "f": 1.5, "b": False, "s": None, "q": "2", "@id": 1}]
    ents = rows(spark, "record_type string, payload string",
                [("T", json.dumps(p)) for p in payloads])
    got = {r.field: (r.type, r.present, r.nulls) for r in ingest.conform_schema(ents).collect()}
    assert got == {"i": ("bigint", 2, 0), "f": ("double", 2, 0), "b": ("boolean", 2, 0),
                   "s": ("string", 1, 1), "q": ("string", 2, 0)}


CAPTURES = "capture_id long, controller string, cycle long, command string, output string, error string"


def _captures(spark, data):
    return rows(spark, CAPTURES, [(i, "wlc", 1, cmd, out, err) for i, (cmd, out, err) in enumerate(data)])


def test_ruled_tables_keyed_rows_and_quarantine(spark):
    good = ("show ap summary\r\nAP Name     Slots  Location\r\n----------  -----  ----------\r\n"
            "ap-1        2      east wing\r\nap-2        3      west\r\nap-1        4      north")
    bad = "show ap summary\nAP Name     Slots\n----------  -----\nap-3\n"
    caps = _captures(spark, [("show ap summary", good, None), ("show ap summary", bad, None),
                             ("show ap summary", None, "timeout")])
    tables = commands.ruled_tables(commands.ruled_table_lines(commands.capture_lines(caps)))
    assert tables.count() == 3
    keyed = {r.index_value: r.cells for r in
             commands.keyed_rows(tables, commands.summary_index()).collect()}
    assert keyed == {"ap-1": {"Slots": "4", "Location": "north"},
                     "ap-2": {"Slots": "3", "Location": "west"}}
    q = commands.quarantine(caps, commands.ruled_table_lines(commands.capture_lines(caps)))
    assert {r.capture_id: r.reason for r in q.collect()} == {1: "bad_table", 2: "failed"}


def test_detail_blocks(spark):
    out = ("show client detail 02:00:00:00:01:01\nState............ Associated\n"
           "Rates............ 6,12,\n    ............. 24\nCounters\n  Retries........ 3\n"
           "  Deeper\n    Leaf........ x\nTail.......... end")
    caps = _captures(spark, [("show client detail 02:00:00:00:01:01", out, None)])
    got = {(tuple(r.path), r.name): r.value
           for r in commands.detail_items(commands.capture_lines(caps)).collect()}
    assert got == {((), "State"): "Associated", ((), "Rates"): "6,12,24",
                   (("Counters",), "Retries"): "3", (("Counters", "Deeper"), "Leaf"): "x",
                   ((), "Tail"): "end"}


def test_spaced_table_and_cores(spark):
    cpu = "show process cpu\nName        PID   CPU Use\nweb task    11    4\nweb task    12    7\n" \
          "radio       13    39 (\nidle        14    n/a\n"
    load = "show cpu\nIndividual CPU load: 3%/9%, 0%/1%, bad\n"
    caps = _captures(spark, [("show process cpu", cpu, None), ("show cpu", load, None)])
    lines = commands.capture_lines(caps)
    procs = commands.process_cpu(commands.spaced_tables(lines)).collect()
    assert {r.name: r.cpu_use for r in procs} == {"web task": 7, "radio": 39, "idle": None}
    cores = sorted((r.core, r.average, r.peak) for r in commands.core_load(lines).collect())
    assert cores == [(0, 3, 9), (1, 0, 1)]


@pytest.mark.parametrize("chunk", [1, 3, ingest.TTL_CHUNK])
def test_ttl_matches_sequential_rule_on_landed_pages(spark, chunk):
    from oracle import data_root
    from airtrace.sources.tables import read_table
    ents = ingest.unnest(ingest.parse_pages(read_table(spark, data_root("sf0.001"), "api_pages")))
    got = {(r.site, r.record_type, r.record_id, r.poll_ts): r.emitted
           for r in ingest.ttl_decisions(ents, chunk=chunk).collect()}
    sightings = {}
    for r in ents.where(F.col("record_id").isNotNull()).collect():
        sightings.setdefault((r.site, r.record_type, r.record_id), {})[r.poll_ts] = r.prev_poll_ts
    want = {}
    for key, polls in sightings.items():
        last = None
        for poll in sorted(polls):
            prev = polls[poll]
            emit = last is None or (prev is not None and last < prev - ingest.TTL_MS)
            if emit:
                last = poll
            want[(*key, poll)] = emit
    assert got == want


def test_detail_blocks_repeated_titles(spark):
    out = ("show client detail 02:00:00:00:01:02\nState............ Probing\n"
           "Counters\n  Retries........ 3\n  Drops........ 1\n"
           "State............ Associated\n"
           "Counters\n  Retries........ 5\n"
           "Radio\n  Slot........ 0\n  Slot........ 1\n  Power........ 7\n")
    caps = _captures(spark, [("show client detail 02:00:00:00:01:02", out, None)])
    got = {(tuple(r.path), r.name): r.value
           for r in commands.detail_items(commands.capture_lines(caps)).collect()}
    # The second Counters block replaces the first whole (Drops goes with it);
    # a name repeated inside one block keeps its later value only.
    assert got == {((), "State"): "Associated", (("Counters",), "Retries"): "5",
                   (("Radio",), "Slot"): "1", (("Radio",), "Power"): "7"}


def test_dimension_join_same_rows_either_side_of_the_limit(spark):
    from airtrace.operators.dimension import join_dimension
    facts = rows(spark, "site string, mac string, v long",
                 [("s1", "aa", 1), ("s1", "bb", 2), ("s2", "aa", 3), ("s1", None, 4)])
    names = rows(spark, "site string, mac string, apName string",
                 [("s1", "aa", "ap-1"), ("s2", "aa", "ap-2"), ("s2", "cc", "ap-3")])
    small = join_dimension(facts, names, ["site", "mac"], "left")
    big = join_dimension(facts, names, ["site", "mac"], "left", max_rows=0)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    want = {(1, "ap-1"), (2, None), (3, "ap-2"), (4, None)}
    assert {(r.v, r.apName) for r in small.collect()} == want
    assert {(r.v, r.apName) for r in big.collect()} == want


def test_empty_dimension_keeps_its_schema(spark):
    from airtrace.operators.dimension import materialise
    empty = rows(spark, "ip string, port int, seen map<string,long>", [])
    back = materialise(empty)
    assert back.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == \
        [("ip", "string"), ("port", "int"), ("seen", "map<string,bigint>")]


def test_detail_block_and_value_of_one_name_replace_each_other(spark):
    out = ("show ap config general ap-9\nMode........ auto\nMode\n  Channel........ 6\n"
           "Power\n  Level........ 2\nPower........ max\n")
    caps = _captures(spark, [("show ap config general ap-9", out, None)])
    got = {(tuple(r.path), r.name): r.value
           for r in commands.detail_items(commands.capture_lines(caps)).collect()}
    # The Mode block replaces the earlier Mode value; the later Power value
    # replaces the Power block.
    assert got == {(("Mode",), "Channel"): "6", ((), "Power"): "max"}


def test_poll_look_back_is_strict_and_in_whole_seconds(spark):
    data = [(999_400_000, 1_000_000_900, "ASSOCIATED"), (999_400_001, 1_000_000_900, "ASSOCIATED"),
            (999_400_001, 1_000_000_900, "associated"), (999_400_001, 1_000_000_900, None)]
    records = spark.createDataFrame(data, "ts long, local_ts long, status string")
    assert ingest.poll_filter(records).count() == 3
    assert [r.ts for r in ingest.poll_filter(records, status="ASSOCIATED").collect()] == [999_400_001]
    assert ingest.poll_filter(records, timed=False).count() == 4


def test_dashes_open_a_table_only_under_their_header(spark):
    texts = ["Name\n\n----\nx", "----\nx", "Id\n--\n7", "Name\n----\nx\n----\ny"]
    caps = _captures(spark, [("show", text, None) for text in texts])
    classified = commands.ruled_table_lines(commands.capture_lines(caps))
    assert [(r.capture_id, r.cells) for r in commands.ruled_tables(classified).collect()] == [(2, {"Id": "7"})]
    assert [(r.capture_id, r.reason) for r in commands.quarantine(caps, classified).collect()] == [(3, "bad_table")]
