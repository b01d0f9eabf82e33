"""Payload schemas and projections on made-up payloads."""

from __future__ import annotations

import pytest

from airtrace.plans import ingest, projection

ENTITIES = "site string, record_type string, poll_ts long, page_no int, pos int, record_id long, payload string"


def entities(spark, payloads, record_type="T"):
    return spark.createDataFrame([("s", record_type, 1, 0, i, i, p) for i, p in enumerate(payloads)], ENTITIES)


def projected(ents):
    rows = projection.conform_projection(ents, ingest.conform_schema(ents)).orderBy("record_type", "pos").collect()
    return [(r.pos, r.bigints, r.doubles, r.booleans, r.strings) for r in rows]


def test_fields_of_the_schema_are_filled_or_null(spark):
    got = projected(entities(spark, ['{"a": 1, "b": "x"}', '{"a": 2.5, "c": [1]}']))
    assert got == [(0, {}, {"a": 1.0}, {}, {"b": "x"}), (1, {}, {"a": 2.5}, {}, {"b": None})]


def test_mixed_fields_keep_their_plain_values(spark):
    ents = entities(spark, ['{"a": "t", "n": 7}', '{"a": {"z": 1}, "n": {"z": 1}}', '{"a": true, "n": [2], "o": {}}'])
    schema = {r.field: (r.type, r.present, r.nulls) for r in ingest.conform_schema(ents).collect()}
    assert schema == {"a": ("string", 3, 0), "n": ("bigint", 3, 0)}
    assert projected(ents) == [(0, {"n": 7}, {}, {}, {"a": "t"}), (1, {"n": None}, {}, {}, {"a": None}),
                               (2, {"n": None}, {}, {}, {"a": "true"})]


def test_only_objects_are_projected_and_names_keep_their_case(spark):
    ents = entities(spark, [None, "text", "[1]", "{}", '{"k": 1, "K": "é \\" x", "@id": 4, "$t": 5}'])
    assert projected(ents) == [(3, {"k": None}, {}, {}, {"K": None}), (4, {"k": 1}, {}, {}, {"K": 'é " x'})]
    assert projected(entities(spark, [])) == []


def test_record_types_have_their_own_schema_and_table(spark, tmp_path):
    ents = entities(spark, ['{"v": 1, "V": 2, "site": "x"}']).union(entities(spark, ['{"w": 0.5}'], "U"))
    schema = ingest.conform_schema(ents)
    rows = projection.conform_projection(ents, schema)
    assert [(r.record_type, r.bigints, r.doubles) for r in rows.orderBy("record_type").collect()] == [
        ("T", {"v": 1, "V": 2}, {}), ("U", {}, {"w": 0.5})]
    paths = projection.write_typed_tables(rows, schema, str(tmp_path))
    table = spark.read.parquet(paths["T"])
    assert table.columns == [*projection.KEYS, "V", "site_2", "v_2"]
    assert table.select("V", "site_2", "v_2").collect() == [(2, "x", 1)]
    assert spark.read.parquet(paths["U"]).select("w").dtypes == [("w", "double")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_row_of_a_type_has_the_same_fields(spark, data_dir, scale):
    rows = projection.run_conform_projection(spark, f"{data_dir}/{scale}")
    keys = ("array_sort(map_keys(bigints))", "array_sort(map_keys(doubles))", "array_sort(map_keys(strings))")
    assert rows.selectExpr("record_type", *keys).distinct().count() == rows.select("record_type").distinct().count()
    objects = ingest.unnest(ingest.parse_pages(spark.read.parquet(f"{data_dir}/{scale}/api_pages.parquet")))
    assert rows.count() == objects.where("payload like '{%'").count()
