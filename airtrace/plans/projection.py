"""API payloads projected onto the schema found in them.

The schema of a record type is inferred from its own payloads at run time. It is
joined to them as data, so the projection needs no column names in advance; only
the typed tables, whose columns they become, read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators.dimension import join_dimension, materialise
from airtrace.plans.ingest import conform_schema, parse_pages, rejected_pages, unnest
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table

KEYS = ("site", "record_type", "poll_ts", "page_no", "pos", "record_id")
# Column of each type's fields in the projection.
TYPES = {"bigint": "bigints", "double": "doubles", "boolean": "booleans", "string": "strings"}


def conform_projection(entities: DataFrame, schema: DataFrame) -> DataFrame:
    """Every payload that is a JSON object with exactly the fields of its type's ``schema``.

    Each field is a key of the map that holds its type: ``bigints``, ``doubles``,
    ``booleans`` or ``strings``. Fields that the payload lacks, or where it holds null, an
    object or an array, are NULL; fields outside the schema are dropped. In a string
    field, text is kept exactly and other values appear as their JSON text. A record type
    without fields of a type has an empty map there. Field names are case sensitive.
    """
    fields = schema.groupBy("record_type").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("type") == t, F.col("field")))).alias(f"__{t}") for t in TYPES])
    typed, text = F.col("__typed"), F.col("__text")
    rows = (join_dimension(entities, fields, ["record_type"])
            .withColumn("__typed", F.from_json("payload", "map<string,variant>"))
            .withColumn("__text", F.from_json("payload", "map<string,string>"))
            .where(typed.isNotNull()))

    def value(kind: str, field: Column) -> Column:
        found = F.try_element_at(typed, field)
        if kind != "string":
            return F.try_variant_get(found, "$", kind)
        return F.when(~F.schema_of_variant(found).rlike("^(OBJECT|ARRAY|VOID)"), F.try_element_at(text, field))

    def mapped(kind: str) -> Column:
        names = F.coalesce(F.col(f"__{kind}"), F.array().cast("array<string>"))
        return F.map_from_arrays(names, F.transform(names, lambda field: value(kind, field)))

    return rows.select(*KEYS, *[mapped(kind).alias(column) for kind, column in TYPES.items()])


def write_typed_tables(projected: DataFrame, schema: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one table per record type, its columns the keys of a record and the schema's fields.

    Returns record type -> path. Column names that differ only in case, or from a
    record's keys, get a number: tables do not tell them apart.
    """
    paths = {}
    rows = schema.orderBy("record_type", "field").collect()
    for i, record_type in enumerate(dict.fromkeys(r["record_type"] for r in rows)):
        taken, columns = {k.lower() for k in KEYS}, []
        for r in (r for r in rows if r["record_type"] == record_type):
            name, n = r["field"], 1
            while name.lower() in taken:
                n += 1
                name = f"{r['field']}_{n}"
            taken.add(name.lower())
            columns.append(F.col(TYPES[r["type"]])[F.lit(r["field"])].alias(name))
        paths[record_type] = f"{out_dir}/table-{i}"
        (projected.where(F.col("record_type") == record_type).select(*KEYS, *columns)
         .write.mode("errorifexists").parquet(paths[record_type]))
    return paths


def run_conform_projection(spark: SparkSession, root: str) -> DataFrame:
    """All payloads on their type's schema; typed tables and unreadable pages are written besides."""
    pages = read_table(spark, root, "api_pages")
    rejected_pages(pages).write.mode("errorifexists").parquet(scratch_dir(spark, "rejected-pages"))
    entities = materialise(unnest(parse_pages(pages)).select(*KEYS, "payload"), "payloads")
    schema = materialise(conform_schema(entities), "payload-schema")
    projected = materialise(conform_projection(entities, schema), "projected-payloads")
    write_typed_tables(projected, schema, scratch_dir(spark, "typed-tables"))
    return projected
