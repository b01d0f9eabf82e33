"""Rates, lags, outliers, roams and inventories on made-up rows."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from airtrace.operators import ordered
from airtrace.operators.quantiles import interpolated_quantiles, least_covering
from airtrace.plans import commands, ingest, profile, roaming

MIN = 60_000


def test_lag_of_each_record_counts_once(spark):
    rows = [("s", "T", i, 10, 10 + lag) for i, lag in enumerate([1, 2, 3, 900_000])]
    rows += [("s", "T", 0, 10, 5_000_000), ("s", "T", 0, 10, 11), ("s", "U", 1, 5, 5)]
    got = ingest.collection_lag(spark.createDataFrame(
        rows, "site string, record_type string, record_id long, ts long, local_ts long")).orderBy("record_type").collect()
    assert [tuple(r) for r in got] == [("s", "T", 4, 1, 2, 900_000), ("s", "U", 1, 0, 0, 0)]


@pytest.mark.parametrize("spread", [1, 40, 1e9])
def test_quantiles_match_sorted_values(spark, spread):
    rng = random.Random(spread)
    values = {k: [round(rng.uniform(-spread, spread), 1) for _ in range(n)] for k, n in (("a", 1), ("b", 2), (None, 501))}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, v double")
    got = {r.k: r for r in interpolated_quantiles(rows, ["k"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    assert {k: r.n for k, r in got.items()} == {k: len(v) for k, v in values.items()}
    for k, v in values.items():
        want = statistics.quantiles(v, n=4, method="inclusive") if len(v) > 1 else [v[0]] * 3
        assert (got[k].q1, got[k].q3) == pytest.approx((want[0], want[2]), rel=1e-9)
    ranks = {r.k: r for r in least_covering(rows, ["k"], "v", {"half": 50, "most": 99}).collect()}
    for k, v in values.items():
        least = [min(x for x in v if sum(y <= x for y in v) * 100 >= p * len(v)) for p in (50, 99)]
        assert [ranks[k].half, ranks[k].most] == least


def test_an_ap_is_compared_with_itself(spark):
    schema = "site string, apName string, timestamp long, snr double, rssi double, norm_retryCount double, " \
             "channelUtilization long, count long"
    rows = [("s", "a", t, float(v), None, None, None, 1) for t, v in enumerate([1, 2, 3, 4, 100])]
    rows += [("s", "b", t, 100.0, None, None, None, None) for t in range(5)]
    got = profile.ap_outliers(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [("s", "a", 4, "snr", 100.0, -1.0, 7.0)]


@pytest.mark.parametrize("per_block", [1, 2, 4096])
def test_roams_and_returns(spark, monkeypatch, per_block):
    monkeypatch.setattr(roaming, "RUNS_PER_BLOCK", per_block)
    rows = [("s", "c", i + 1, ap, i * 2 * MIN, (i + 1) * 2 * MIN if i < 3 else None) for i, ap in enumerate("ABAC")]
    rows += [("s", "d", 1, "A", 0, 4 * MIN), ("s", "d", 2, "B", 4 * MIN, None), ("s", "e", 1, "A", 0, None)]
    stays = spark.createDataFrame(rows, "site string, clientMac string, stay long, apName string, start long, end long")
    got = {(r.from_ap, r.to_ap): (r.roams, r.clients, r.returns, r.mean_stay_min) for r in roaming.roam_flows(stays).collect()}
    assert got == {("A", "B"): (2, 2, 0, 3.0), ("B", "A"): (1, 1, 1, 2.0), ("A", "C"): (1, 1, 0, 2.0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_roams_add_up_to_stays_minus_clients(spark, data_dir, scale):
    stays = roaming.run_ap_stays(spark, f"{data_dir}/{scale}")
    want = stays.groupBy("site").agg((F.count(F.lit(1)) - F.count_distinct("clientMac")).alias("n")).where("n > 0")
    got = roaming.run_roam_flows(spark, f"{data_dir}/{scale}").groupBy("site").agg(F.sum("roams").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_inventories_are_reconciled(spark):
    long_name = "corridor-" + "x" * 29 + "  end"  # the listing shows 40 characters: two spaces, then nothing
    aps = [(1, "s", "AccessPointDetails_5.json", 1, "AccessPointDetails", "AA:01", "old"),
           (2, "s", "AccessPointDetails.json", 1, "AccessPointDetails", "aa:01", " lobby "),
           (3, "s", "AccessPointDetails.json", 2, "AccessPointDetails", "aa:02", long_name),
           (4, "s", "AccessPointDetails.json", 3, "AccessPointDetails", "aa:03", "only here"),
           (5, "s", "AccessPointDetails.json", 4, "AccessPointDetails", "aa:04", "renamed"),
           (6, "s", "AccessPointDetails.json", 5, "AccessPointDetails", None, "no mac"),
           (7, "s", "Radios.json", 1, "Radios", "aa:09", "a radio")]
    inventory = spark.createDataFrame(aps, "record_id long, site string, file_name string, line_no long, "
                                           "record_type string, macAddress string, name string")
    listings = [(1, 10, 3, "Aa:01", "hall"), (2, 20, 3, "AA:01", "lobby"), (2, 20, 4, "aa:02", long_name[:38]),
                (2, 20, 5, "aa:04", "before"), (2, 20, 6, "aa:05", "new"), (2, 20, 7, "", "none")]
    tables = spark.createDataFrame(
        [(c, cycle, "show ap summary", ln, {"Ethernet MAC": m, "AP Name": n}) for c, cycle, ln, m, n in listings],
        "capture_id long, cycle long, command string, ln int, cells map<string,string>")
    got = {r.mac: tuple(r)[1:] for r in commands.ap_inventory_reconcile(inventory, tables).collect()}
    assert got == {"aa:01": ("both", " lobby ", "lobby", True, 2), "aa:02": ("both", long_name, long_name[:38], True, 1),
                   "aa:03": ("api_only", "only here", None, None, 0), "aa:04": ("both", "renamed", "before", False, 1),
                   "aa:05": ("listed_only", None, "new", None, 1)}


def test_tasks_of_the_collection_lag_follow_the_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    records = spark.range(95).selectExpr("'s' AS site", "'RFStats' AS record_type", "id AS record_id", "0L AS ts", "id AS local_ts")
    lag = ingest.collection_lag(records)
    assert ", 10), REPARTITION_BY_NUM" in lag._jdf.queryExecution().toString()
    assert [tuple(r) for r in lag.collect()] == [("s", "RFStats", 95, 0, 47, 94)]
