"""Streams over split tables, and small cases of page, load-line and histogram rules.

All pages, walks and command output here are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from airtrace.functions.json import is_json
from airtrace.plans.commands import CORE_LOAD_PREFIX, core_load
from airtrace.plans.ingest import emitted_records, kept_entities, route_by_type, write_routed
from airtrace.sources.tables import read_table
from airtrace.streaming.ingest import PAGES_SCHEMA, read_ingested, run_ingest, run_stream_ingest
from airtrace.streaming.snmp import run_stream_snmp
from oracle import data_root


def _page(poll, number, ids, broken=False):
    entity = [{"@dtoType": "x", "x": {"@id": i}} for i in ids]
    body = json.dumps({"queryResponse": {"@type": "T", "@count": 3, "@first": number, "@last": number + len(ids) - 1,
                                         "entity": entity}})
    return "s", "T", poll, None, number, body[:-4] if broken else body


def test_poll_split_over_files_and_runs_equals_batch(spark):
    rows = [_page(1000, 0, [1]), _page(1000, 1, [2], broken=True), _page(1000, 2, [3]), _page(2000, 0, [4, 5, 6])]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], PAGES_SCHEMA).coalesce(1).write.parquet(f"{work}/landing/step{i}")
        archive = run_ingest(spark, f"{work}/landing/step*", f"{work}/ingest", close_last=i == len(rows) - 1)
    got = {r["record_id"] for r in read_ingested(spark, archive).collect()}
    want = emitted_records(kept_entities(spark.createDataFrame(rows, PAGES_SCHEMA)))
    assert got == {r["record_id"] for r in want.collect()} == {1, 4, 5, 6}


def test_streams_read_folders_of_part_files(spark):
    root, work = data_root("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("api_pages", "varbinds", "trap_varbinds", "oid_catalog", "agents"):
        read_table(spark, root, name).repartition(3).write.parquet(f"{work}/{name}.parquet")
    for job, columns in ((run_stream_ingest, ["site", "record_type", "poll_ts", "record_id"]),
                         (run_stream_snmp, ["agent", "kind", "ts"])):
        whole, split = job(spark, root).select(*columns), job(spark, work).select(*columns)
        assert whole.count() > 0
        assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0


def test_pages_without_records_make_an_empty_archive(spark):
    for rows in ([], [_page(1000, 0, [], broken=True)]):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(f"{work}/landing")
        assert read_ingested(spark, run_ingest(spark, f"{work}/landing", f"{work}/ingest")).count() == 0


def test_only_one_whole_value_is_json(spark):
    texts = ['{"a": 1}', '{"a": 1} rest', '{"a": 1}, {"b": 2}', '1, "c": 2', '{"a"', "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", is_json(F.col("t")))
    assert [r[1] for r in sorted(got.collect())] == [True, False, False, False, False, False, False]


def test_empty_type_is_routed_as_text(spark):
    body = json.dumps({"queryResponse": {"@type": "", "@count": 0}})
    routed = route_by_type(spark.createDataFrame([("s", "T", 1, None, 0, body)], PAGES_SCHEMA))
    path = write_routed(routed, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/routed")
    assert spark.read.parquet(path).first()["routed_type"] == ""


def test_load_line_of_any_length_and_strict_items(spark):
    line = CORE_LOAD_PREFIX + " " + ", ".join(["3%/9%"] * 180_000 + ["3 % / 9 %", "0%/1%"])
    got = core_load(spark.createDataFrame([(1, 1, line)], "capture_id int, ln int, line string"))
    assert got.count() == 180_001
    assert got.where("core = 180001").first()[1:] == (180001, 0, 1)
