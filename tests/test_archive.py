"""The archive: landed JSON Lines files, read order and the sink round trip.

Records are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrace.operators import ordered
from airtrace.plans.warehouse import latest_lookup
from airtrace.sources import archive
from airtrace.sources.tables import ENVELOPE, read_table, with_record_type
from oracle import data_root


def _write_lines(folder, site, name, records):
    os.makedirs(os.path.join(folder, site), exist_ok=True)
    with open(os.path.join(folder, site, name), "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_landed_files_keep_line_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def rec(i, name):
        return {"@id": i, "$timestamp": 1000 + i, "$local_timestamp": 2000 + i,
                "macAddress": "m", "name": name}
    _write_lines(folder, "site-a", "AccessPointDetails_10.json", [rec(1, "b"), rec(2, "b2")])
    _write_lines(folder, "site-a", "AccessPointDetails_9.json", [rec(3, "a")])
    _write_lines(folder, "site-a", "AccessPointDetails.json", [rec(4, "c"), rec(5, "c2"), rec(6, "c3")])
    rows = archive.read_landed_archive(spark, folder)
    got = {(r.file_name, r.line): r.record_id for r in rows.collect()}
    assert got == {("AccessPointDetails_10.json", 1): 1, ("AccessPointDetails_10.json", 2): 2,
                   ("AccessPointDetails_9.json", 1): 3, ("AccessPointDetails.json", 1): 4,
                   ("AccessPointDetails.json", 2): 5, ("AccessPointDetails.json", 3): 6}
    assert [r.record_id for r in rows.orderBy("seq").collect()] == [3, 1, 2, 4, 5, 6]
    names = rows.select("site", "record_type", "file_name", F.col("line").alias("line_no"), "record_id", "ts",
                        F.get_json_object("text", "$.macAddress").alias("macAddress"),
                        F.get_json_object("text", "$.name").alias("name"),
                        F.lit(None).cast("string").alias("apName"),
                        F.lit(None).cast("string").alias("baseRadioMac"),
                        F.lit(None).cast("long").alias("slotId"))
    assert [r.apName for r in latest_lookup(names).collect()] == ["c3"]


@pytest.fixture
def split_bytes(spark):
    """Sets the size at which Spark splits files, and restores it."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, size)
    spark.conf.set(key, before)


def test_positions_do_not_depend_on_file_splits(spark, split_bytes):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    many = [{"@id": i, "text": "é" * (i * 7 % 60)} for i in range(300)]
    _write_lines(folder, "north + east 50%", "ClientStats_12.json", many)
    _write_lines(folder, "north + east 50%", "ClientStats.json", many[:9])
    _write_lines(folder, "b", "Radios.json", many[:1] * 3)
    want = [("b", "Radios", None, 1 + i, 1 + i, 0) for i in range(3)]
    want += [("north + east 50%", "ClientStats", 12, 1 + i, 1 + i, i) for i in range(300)]
    want += [("north + east 50%", "ClientStats", None, 1 + i, 301 + i, i) for i in range(9)]
    for size in (700, 5_000, 1 << 27):
        split_bytes(size)
        rows = archive.landed_archive_scan(spark, folder).orderBy("site", "record_type", "seq").drop("file_name")
        assert [tuple(r) for r in rows.collect()] == want


def test_lines_that_are_not_json_are_rejected_and_keep_their_place(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/s")
    with open(f"{folder}/s/ClientStats.json", "w") as fh:
        fh.write('{"@id": 1}\n{"@id": 2\n\n{"@id": "4"}')  # cut short, and an empty line
    rows = archive.read_landed_archive(spark, folder).orderBy("line")
    assert [(r.line, r.seq, r.valid) for r in rows.collect()] == [(1, 1, True), (2, 2, False), (3, 3, False), (4, 4, True)]
    assert [r.record_id for r in rows.where("valid").collect()] == [1, 4]
    assert [r.line for r in archive.landed_archive_scan(spark, folder).orderBy("line").collect()] == [1, 4]


@pytest.mark.parametrize("lines_per_block", [7, 100_000])
def test_sink_starts_files_by_size_and_keeps_order(spark, lines_per_block):
    table = read_table(spark, data_root("sf0.001"), "client_stats")
    rows = archive.with_seq(with_record_type(table, "client_stats"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    archive.write_lines(archive.archive_files(rows, 20_000, lines_per_block), out)
    payload = T.StructType([f for f in table.schema if f.name not in ENVELOPE])
    columns = ["site", "record_type", "seq", "record_id", "ts", "local_ts", *payload.fieldNames()]
    back = archive.read_archive(spark, out, payload).select(columns)
    assert back.count() == rows.count()
    assert back.exceptAll(rows.select(columns)).count() == 0
    sizes, longest = [], 0
    for folder, _, names in os.walk(out):
        for name in names:
            if name.endswith(".json"):
                with open(os.path.join(folder, name), "rb") as fh:
                    lines = fh.readlines()
                sizes.append(sum(map(len, lines)))
                longest = max(longest, *map(len, lines))
    assert len(sizes) > 20 and max(sizes) <= 20_000 + longest
    assert sum(size < 20_000 - longest for size in sizes) <= rows.select("site").distinct().count()


def test_sink_replaces_no_file(spark):
    rows = spark.createDataFrame([("s", "Radios.json", 1, "{}")], "site string, file_name string, place int, line string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archive.write_lines(rows, out)
    with pytest.raises(FileExistsError):
        archive.write_lines(rows, out)


def test_gzipped_archive_is_read_like_a_plain_one(spark):
    table = read_table(spark, data_root("sf0.001"), "client_stats")
    rows = archive.with_seq(with_record_type(table, "client_stats"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    archive.write_archive(rows, out, 50_000, compress=True)
    names = [name for _, _, names in os.walk(out) for name in names if not name.startswith(".")]
    assert len(names) > 5 and all(name.endswith(".json.gz") for name in names)
    payload = T.StructType([f for f in table.schema if f.name not in ENVELOPE])
    columns = ["site", "record_type", "seq", "record_id", "ts", "local_ts", *payload.fieldNames()]
    back = archive.read_archive(spark, out, payload).select(columns)
    assert back.count() == rows.count()
    assert back.exceptAll(rows.select(columns)).count() == 0


def test_scan_takes_plain_and_gzipped_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_lines(folder, "s", "ClientStats.json", [{"@id": 3}])
    with gzip.open(f"{folder}/s/ClientStats_5.json.gz", "wt") as fh:
        fh.write('{"@id": 1}\n{"@id": 2\n{"@id": 2}\n')  # the second line is cut short
    rows = archive.landed_archive_scan(spark, folder).orderBy("seq").collect()
    assert [(r.file_name, r.suffix, r.line, r.seq, r.record_id) for r in rows] == [
        ("ClientStats_5.json", 5, 1, 1, 1), ("ClientStats_5.json", 5, 3, 3, 2), ("ClientStats.json", None, 1, 4, 3)]


def test_tasks_of_the_read_order_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    rows = spark.range(95).selectExpr("'s' AS site", "'Radios' AS record_type", "'Radios.json' AS file_name",
                                      "id AS line_no", "id AS record_id")
    numbered = archive.with_seq(rows, lines_per_block=7)
    assert ", 10), REPARTITION_BY_NUM" in numbered._jdf.queryExecution().toString()
    assert sorted((r.line_no, r.seq) for r in numbered.collect()) == [(i, i + 1) for i in range(95)]


def test_archive_moves_records_and_stores_only_what_the_scan_returns(spark, monkeypatch):
    dealt, stored = [], []
    deal, store = archive.deal_rows, archive.materialise
    monkeypatch.setattr(archive, "deal_rows", lambda df, *a: dealt.append(df.columns) or deal(df, *a))
    monkeypatch.setattr(archive, "materialise", lambda df, *a: stored.append(df.columns) or store(df, *a))
    rows = spark.range(1, 6).selectExpr("'s' AS site", "'Radios' AS record_type", "id AS seq", "id * 7 AS record_id",
                                        "id AS ts", "id * 1000 AS local_ts", "repeat('x', 50) AS name")
    out = archive.write_archive(rows, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive", 250)
    assert dealt == [["site", "file_name", "place", "record"]]
    with open(f"{out}/s/Radios.json") as fh:
        assert json.loads(fh.readlines()[-1]) == {"@id": 35, "$timestamp": 5, "$local_timestamp": 5000, "name": "x" * 50}
    stored.clear()
    found = archive.landed_archive_scan(spark, out).orderBy("seq").collect()
    assert [(r.seq, r.record_id) for r in found] == [(i, i * 7) for i in range(1, 6)]
    assert stored == [["__path", "__start", "__row", "record_id", "text", "valid"]]
