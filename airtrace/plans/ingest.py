"""Landed management-API response pages: audit, unnest, deduplicate, stamp.

A poll of one site and record type lands as numbered pages whose body is a
``queryResponse`` with ``@count``, ``@first``, ``@last`` and ``entity[]``;
each entity names its payload field in ``@dtoType``. Look-back windows
overlap, so one record id is seen on many polls; it is emitted once and then
suppressed until a time-to-live window has passed.

Per-poll checks are windows over a poll's pages (a bounded group). The
time-to-live decision is a fold over one id's sightings in poll order, which
is inherently sequential; each id is its own group, so the work spreads over
all ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrace.functions.json import is_json
from airtrace.functions.time import whole_seconds_ms
from airtrace.operators.ordered import deal_rows
from airtrace.operators.quantiles import least_covering
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table, with_record_type

TTL_MS = 600_000
LOOK_BACK_MS = 600_000
POLL = ("site", "record_type", "poll_ts")

# Record types whose archive time is their event time; the others are stamped
# with the poll time.
TIMED_TYPES = ("ClientStats", "ClientCounts", "RFStats", "ClientDetails")

BODY_SCHEMA = T.StructType([T.StructField("queryResponse", T.StructType([
    T.StructField("@type", T.StringType()),
    T.StructField("@count", T.StringType()),
    T.StructField("@first", T.StringType()),
    T.StructField("@last", T.StringType()),
    T.StructField("entity", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
]))])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid`` (the body is JSON), the response header fields and the entity list."""
    qr = F.from_json("body", BODY_SCHEMA)["queryResponse"]
    return pages.select(
        "*", is_json(F.col("body")).alias("valid"),
        qr["@type"].alias("declared_type"),
        qr["@count"].try_cast("long").alias("n_count"),
        qr["@first"].try_cast("long").alias("n_first"),
        qr["@last"].try_cast("long").alias("n_last"),
        qr["entity"].alias("entities"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON, with the reason."""
    return parse_pages(pages).where(~F.col("valid")).select(
        "site", "record_type", "poll_ts", "page_no", F.lit("invalid_json").alias("reason"))


def record_id_of(payload: Column) -> Column:
    """The payload's ``@id`` as a bigint, whether a number or quoted text."""
    return F.get_json_object(payload, "$['@id']").try_cast("long")


def unnest(parsed: DataFrame) -> DataFrame:
    """One row per entity of each valid page, with position, dto type, id and payload."""
    ok = parsed.where(F.col("valid"))
    exploded = ok.select("*", F.posexplode("entities").alias("pos", "entity"))
    dto = F.col("entity")["@dtoType"]
    payload = F.element_at(F.col("entity"), dto)
    return exploded.select(
        "site", "record_type", "poll_ts", "prev_poll_ts", "page_no",
        F.col("pos").cast("int").alias("pos"), "declared_type", dto.alias("dto_type"),
        record_id_of(payload).alias("record_id"), payload.alias("payload"))


PAGE_UNNEST_COLUMNS = ("site", "record_type", "poll_ts", "page_no", "pos", "declared_type",
                       "dto_type", "record_id", "payload")


def page_verdicts(parsed: DataFrame) -> DataFrame:
    """Per page: the stop reason (NULL if consistent) and whether it is kept.

    A poll's pages are read in page order; the first page that is invalid,
    changes the first page's count, has a zero count, has no entities or has
    a size other than ``@last - @first + 1`` stops the poll, and it and all
    later pages are dropped.
    """
    w = Window.partitionBy(*POLL).orderBy("page_no")
    size = F.size(F.coalesce(F.col("entities"), F.array()))
    c0 = F.first("n_count").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    staged = parsed.withColumn("first_count", c0).withColumn("n_entities", size)
    reason = (F.when(~F.col("valid"), "invalid_json")
              .when(~F.col("n_count").eqNullSafe(F.col("first_count")), "count_changed")
              .when(F.col("n_count") == 0, "zero_count")
              .when(F.col("n_entities") == 0, "no_entities")
              .when(~F.col("n_entities").eqNullSafe(F.col("n_last") - F.col("n_first") + 1),
                    "size_mismatch"))
    staged = staged.withColumn("reason", reason)
    stopped = F.max(F.col("reason").isNotNull().cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_valid = F.first(F.col("valid")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (staged.withColumn("kept", stopped == 0)
            .withColumn("first_count", F.when(first_valid, F.col("first_count"))))


def page_audit(pages: DataFrame) -> DataFrame:
    """One verdict per poll: pages, kept pages, records on kept pages, the first
    page's count, completeness and the first stop reason."""
    v = page_verdicts(parse_pages(pages))
    stop = F.struct("page_no", "reason")
    agg = v.groupBy(*POLL).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("kept").alias("kept"),
        F.sum(F.when(F.col("kept"), F.col("n_entities")).otherwise(0)).cast("long").alias("records"),
        F.first("first_count", ignorenulls=True).alias("first_count"),
        F.array_sort(F.collect_list(F.when(F.col("reason").isNotNull(), stop))).alias("__stops"))
    reason = F.try_element_at(F.col("__stops"), F.lit(1))["reason"]
    complete = F.coalesce((F.col("records") == F.col("first_count")) & (F.size("__stops") == 0),
                          F.lit(False))
    return agg.select(*POLL, "pages", "kept", "records", "first_count", complete.alias("complete"),
                      reason.alias("reason"))


def kept_entities(pages: DataFrame) -> DataFrame:
    """Entities on the pages kept by the audit."""
    verdicts = page_verdicts(parse_pages(pages))
    return unnest(verdicts.where(F.col("kept")))


# ---------------------------------------------------------------- time to live

_STATE = T.StructType([T.StructField("last", T.LongType()),
                       T.StructField("emits", T.ArrayType(T.LongType()))])
_CARRY = T.StructType([T.StructField("last", T.LongType()),
                       T.StructField("carries", T.ArrayType(T.LongType()))])

# Sightings per chunk of one id's poll-ordered history.
TTL_CHUNK = 256


def ttl_decisions(sightings: DataFrame, window_ms: int = TTL_MS,
                  chunk: int = TTL_CHUNK) -> DataFrame:
    """Emit-or-suppress per distinct (site, record_type, record_id, poll_ts).

    The first sighting is emitted; a later one at poll ``p`` is emitted when
    the last emission ``e`` satisfies ``e < prev_poll_ts(p) - window``. A
    NULL previous poll never expires, and suppressed sightings do not renew
    the time.

    The rule is sequential per id, so an id's sightings are taken in poll
    order and cut into chunks of ``chunk``. One pass over the chunks keeps
    only the last emission time and records it as each chunk's carry; each
    chunk is then decided on its own from its carry, and its sightings are
    marked against that chunk's emissions alone. The work is linear in the
    sightings of an id, however long its history.
    """
    keys = ["site", "record_type", "record_id"]
    per_poll = (sightings.where(F.col("record_id").isNotNull())
                .groupBy(*keys, "poll_ts").agg(F.max("prev_poll_ts").alias("prev_poll_ts")))
    grouped = per_poll.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("poll_ts", "prev_poll_ts"))).alias("__s"))

    def emits_at(last, x):
        return last.isNull() | (x["prev_poll_ts"].isNotNull()
                                & (last < x["prev_poll_ts"] - F.lit(window_ms)))

    def part(c):
        return F.slice(F.col("__s"), c * F.lit(chunk) + 1, F.lit(chunk))

    chunks = F.sequence(F.lit(0), F.ceil(F.size("__s") / F.lit(chunk)).cast("int") - 1)

    # Pass 1: the last emission before every chunk.
    def over_chunk(acc, c):
        after = F.aggregate(part(c), acc["last"],
                            lambda last, x: F.when(emits_at(last, x), x["poll_ts"]).otherwise(last))
        return F.struct(after.alias("last"),
                        F.concat(acc["carries"], F.array(acc["last"])).alias("carries")).cast(_CARRY)

    start = F.struct(F.lit(None).cast("long").alias("last"),
                     F.array().cast("array<long>").alias("carries")).cast(_CARRY)
    carried = grouped.select(*keys, "__s", F.aggregate(chunks, start, over_chunk)["carries"]
                             .alias("__c"))

    # Pass 2: each chunk from its carry; the finish step marks its sightings.
    def step(acc, x):
        return F.when(emits_at(acc["last"], x), F.struct(
            x["poll_ts"].alias("last"),
            F.concat(acc["emits"], F.array(x["poll_ts"])).alias("emits"))).otherwise(acc).cast(_STATE)

    def decide(c):
        init = F.struct(F.element_at("__c", c + 1).alias("last"),
                        F.array().cast("array<long>").alias("emits")).cast(_STATE)
        return F.aggregate(part(c), init, step, lambda acc: F.transform(part(c), lambda x: F.struct(
            x["poll_ts"].alias("poll_ts"), F.array_contains(acc["emits"], x["poll_ts"]).alias("emitted"))))

    return carried.select(*keys, F.inline(F.flatten(F.transform(chunks, decide))))


def event_time(record_type: Column, payload: Column) -> Column:
    """The record's event time from its payload: ``updateTime`` for ClientDetails,
    else ``collectionTime``; NULL when the payload has none."""
    field = F.when(record_type == "ClientDetails", F.get_json_object(payload, "$.updateTime")) \
        .otherwise(F.get_json_object(payload, "$.collectionTime"))
    return field.try_cast("long")


def archive_time(record_type: Column, payload: Column, poll_ts: Column) -> Column:
    """Archive time: the event time of the timed types, else the poll time."""
    return F.coalesce(F.when(record_type.isin(*TIMED_TYPES), event_time(record_type, payload)),
                      poll_ts)


def poll_filter(records: DataFrame, look_back_ms: int = LOOK_BACK_MS, timed: bool = True,
                status: str | None = None) -> DataFrame:
    """Records a poll at ``local_ts`` asks for: ``ts`` newer than the poll time
    minus the look-back, cut to whole seconds. Types without an event time
    (``timed`` false) all pass. With ``status``, only records in that status are kept."""
    if timed:
        records = records.where(F.col("ts") > whole_seconds_ms(F.col("local_ts") - F.lit(look_back_ms)))
    if status is not None:
        records = records.where(F.col("status") == status)
    return records


def strip_meta(payload: Column) -> Column:
    """Payload JSON without its ``@`` fields; nested values stay JSON."""
    m = F.from_json(payload, "map<string,variant>")
    return F.to_json(F.map_filter(m, lambda k, v: ~k.startswith("@")))


def emitted_records(entities: DataFrame, window_ms: int = TTL_MS) -> DataFrame:
    """Archive records: one per emitted (site, record_type, record_id, poll_ts).

    ``ts`` is the payload's event time, or the poll time for types without
    one; ``local_ts`` is the poll time cut to whole seconds.
    """
    decisions = ttl_decisions(entities, window_ms).where(F.col("emitted"))
    keys = ["site", "record_type", "record_id", "poll_ts"]
    first = (entities.where(F.col("record_id").isNotNull())
             .groupBy(*keys).agg(F.min_by("payload", F.struct("page_no", "pos")).alias("payload")))
    out = first.join(decisions.select(*keys), keys, "left_semi")
    ts = archive_time(F.col("record_type"), F.col("payload"), F.col("poll_ts"))
    return out.select("site", "record_type", "poll_ts", "record_id", ts.alias("ts"),
                      whole_seconds_ms(F.col("poll_ts")).alias("local_ts"),
                      strip_meta(F.col("payload")).alias("payload"))


def poll_stats(pages: DataFrame, window_ms: int = TTL_MS) -> DataFrame:
    """Per poll over kept pages: records returned, emitted and skipped, and
    the event-time range of the returned records."""
    ents = kept_entities(pages)
    decisions = ttl_decisions(ents, window_ms)
    emitted = (decisions.where(F.col("emitted")).groupBy(*POLL)
               .agg(F.count(F.lit(1)).alias("emitted")))
    et = event_time(F.col("record_type"), F.col("payload"))
    returned = ents.groupBy(*POLL).agg(F.count(F.lit(1)).alias("returned"),
                                       F.min(et).alias("min_ts"), F.max(et).alias("max_ts"))
    polls = pages.select(*POLL).distinct()
    out = polls.join(returned, list(POLL), "left").join(emitted, list(POLL), "left")
    ret = F.coalesce(F.col("returned"), F.lit(0)).cast("long")
    emi = F.coalesce(F.col("emitted"), F.lit(0)).cast("long")
    return out.select(*POLL, ret.alias("returned"), emi.alias("emitted"),
                      (ret - emi).alias("skipped"), "min_ts", "max_ts")


def collection_lag(records: DataFrame, look_back_ms: int = LOOK_BACK_MS) -> DataFrame:
    """How late records reach the archive, per site and record type.

    A record is a distinct ``record_id``, however often it was sighted or repeated; its
    lag runs from its first event time to its first collection. ``missed`` counts lags
    beyond the look-back. ``median_ms`` and ``p99_ms`` are the smallest lags that half
    and 99% of the records do not exceed: how long a look-back must be to catch them.
    """
    keys = ["site", "record_type"]
    dealt = deal_rows(records, records.count(), *keys, "record_id")
    lags = dealt.groupBy(*keys, "record_id").agg((F.min("local_ts") - F.min("ts")).alias("lag"))
    counted = lags.groupBy(*keys, "lag").agg(F.count(F.lit(1)).alias("records"))
    missed = counted.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("lag") > look_back_ms, F.col("records"))), F.lit(0)).alias("missed"))
    covering = least_covering(lags, keys, "lag", {"median_ms": 50, "p99_ms": 99})
    return covering.join(missed, keys).select(*keys, F.col("n").alias("records"), "missed", "median_ms", "p99_ms")


# ---------------------------------------------------------------- routing and schemas

def route_by_type(pages: DataFrame) -> DataFrame:
    """Route every page to the dataset named by its declared ``@type``."""
    parsed = parse_pages(pages)
    routed = F.when(F.col("valid"), F.col("declared_type"))
    return parsed.select("site", "record_type", "poll_ts", "page_no", routed.alias("routed_type"),
                         F.coalesce(routed == F.col("record_type"), F.lit(False)).alias("matches"))


def write_routed(routed_pages: DataFrame, out_dir: str) -> str:
    """Write one folder per routed type (``folder=<type>``).

    The type stays a column as well: a folder name cannot tell an empty type from a missing one.
    """
    (routed_pages.withColumn("folder", F.col("routed_type"))
     .write.mode("errorifexists").partitionBy("folder").parquet(out_dir))
    return out_dir


def _kind(type_name: Column) -> Column:
    return (F.when(type_name.startswith("OBJECT") | type_name.startswith("ARRAY"), "nested")
            .when(type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
            .when(type_name.rlike(r"^DECIMAL\(\d+,0\)$"), "int")
            .when(type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT"), "frac")
            .when(type_name == "BOOLEAN", "bool")
            .when(type_name == "VOID", "null")
            .otherwise("text"))


def conform_schema(entities: DataFrame) -> DataFrame:
    """Infer one type per top-level payload field and record type.

    ``bigint`` if every non-null value is an integral number, ``double`` if
    numeric with a fraction anywhere, ``boolean`` if all booleans, else
    ``string`` (quoted numbers are strings). ``@``/``$`` fields are left out.
    Objects and arrays have no type here: a field that holds nothing else is
    left out too, and a field that holds both is typed by its other values.
    """
    payloads = entities.where(F.col("payload").isNotNull()).select(
        "record_type", F.from_json("payload", "map<string,variant>").alias("m"))
    totals = payloads.groupBy("record_type").agg(F.count(F.lit(1)).alias("__total"))
    fields = payloads.select("record_type", F.explode("m").alias("field", "v"))
    kinds = fields.select("record_type", "field", _kind(F.schema_of_variant("v")).alias("k"))
    per = kinds.groupBy("record_type", "field").agg(
        F.count_if(F.col("k") != "null").alias("present"),
        F.count_if(F.col("k") == "nested").alias("__nested"),
        F.count_if(F.col("k") == "int").alias("__int"),
        F.count_if(F.col("k") == "frac").alias("__frac"),
        F.count_if(F.col("k") == "bool").alias("__bool"),
        F.count_if(F.col("k") == "text").alias("__text"))
    plain = F.col("present") - F.col("__nested")
    scalar = per.where(((plain > 0) | (F.col("__nested") == 0)) & ~F.col("field").startswith("@")
                       & ~F.col("field").startswith("$"))
    numeric = F.col("__int") + F.col("__frac")
    kind = (F.when((plain > 0) & (F.col("__int") == plain), "bigint")
            .when((plain > 0) & (numeric == plain), "double")
            .when((plain > 0) & (F.col("__bool") == plain), "boolean")
            .otherwise("string"))
    out = scalar.join(totals, "record_type")
    return out.select("record_type", "field", kind.alias("type"), F.col("present").cast("long"),
                      (F.col("__total") - F.col("present")).cast("long").alias("nulls"))


# ---------------------------------------------------------------- jobs

def _pages(spark, root):
    return read_table(spark, root, "api_pages")


def run_page_unnest(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity of every readable page; the number of unreadable
    pages per site and record type is written to a report table."""
    parsed = parse_pages(_pages(spark, root))
    (parsed.where(~F.col("valid")).groupBy("site", "record_type")
     .agg(F.count(F.lit(1)).alias("invalid_pages"))
     .write.mode("errorifexists").parquet(scratch_dir(spark, "invalid-pages")))
    return unnest(parsed).select(*PAGE_UNNEST_COLUMNS)


def run_rejected_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose body is not valid JSON (the rejects table of unnesting)."""
    return rejected_pages(_pages(spark, root))


def run_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-poll page consistency verdicts."""
    return page_audit(_pages(spark, root))


def run_ttl_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Emit-or-suppress decisions for every sighted record id."""
    return ttl_decisions(unnest(parse_pages(_pages(spark, root))))


def run_poll_stats(spark: SparkSession, root: str) -> DataFrame:
    """Returned, emitted and skipped records per poll."""
    return poll_stats(_pages(spark, root))


def run_route_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Pages routed by declared type, written one folder per type and read back."""
    path = write_routed(route_by_type(_pages(spark, root)), scratch_dir(spark, "routed"))
    back = spark.read.parquet(path)
    return back.select("site", "record_type", "poll_ts", "page_no", "routed_type", "matches")


def run_conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Inferred payload schema per record type; unreadable pages go to a rejects table."""
    pages = _pages(spark, root)
    rejected_pages(pages).write.mode("errorifexists").parquet(scratch_dir(spark, "rejected-pages"))
    return conform_schema(unnest(parse_pages(pages)))


def run_poll_filter(spark: SparkSession, root: str) -> DataFrame:
    """Archived records inside their poll's look-back; of clients only associated ones."""
    def part(table, record_type, **rule):
        return poll_filter(read_table(spark, root, table), **rule).select(
            "site", record_type.alias("record_type"), "record_id", "ts", "local_ts")

    named = F.col("record_type")
    return (part("ap_records", named, timed=False)
            .unionAll(part("client_details", F.lit("ClientDetails"), status="ASSOCIATED"))
            .unionAll(part("client_stats", F.lit("ClientStats"), status="ASSOCIATED"))
            .unionAll(part("rf_records", named)).unionAll(part("client_counts", named)))


def run_collection_lag(spark: SparkSession, root: str) -> DataFrame:
    """Collection lags of all measured and client records."""
    tables = ("client_details", "client_stats", "rf_records", "client_counts")
    parts = [with_record_type(read_table(spark, root, t), t)
             .select("site", "record_type", "record_id", "ts", "local_ts") for t in tables]
    return collection_lag(parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3]))


def run_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Archive records the ingest emits over the whole table (batch form)."""
    return emitted_records(kept_entities(_pages(spark, root)))


# ---------------------------------------------------------------- reference SQL

POLL_FILTER_SQL = """
WITH timed AS (
  SELECT site, 'ClientDetails' AS record_type, record_id, ts, local_ts FROM client_details
  WHERE status = 'ASSOCIATED'
  UNION ALL SELECT site, 'ClientStats', record_id, ts, local_ts FROM client_stats
  WHERE status = 'ASSOCIATED'
  UNION ALL SELECT site, record_type, record_id, ts, local_ts FROM rf_records
  UNION ALL SELECT site, record_type, record_id, ts, local_ts FROM client_counts
)
SELECT site, record_type, record_id, ts, local_ts FROM ap_records
UNION ALL SELECT * FROM timed WHERE ts > (local_ts - 600000) // 1000 * 1000
"""

COLLECTION_LAG_SQL = """
WITH r AS (
  SELECT site, 'ClientDetails' AS record_type, record_id, ts, local_ts FROM client_details
  UNION ALL SELECT site, 'ClientStats', record_id, ts, local_ts FROM client_stats
  UNION ALL SELECT site, record_type, record_id, ts, local_ts FROM rf_records
  UNION ALL SELECT site, record_type, record_id, ts, local_ts FROM client_counts
), lags AS (SELECT site, record_type, min(local_ts) - min(ts) AS lag FROM r GROUP BY site, record_type, record_id)
SELECT site, record_type, count(*) AS records, count(*) FILTER (lag > 600000) AS missed,
       quantile_disc(lag, 0.5) AS median_ms, quantile_disc(lag, 0.99) AS p99_ms
FROM lags GROUP BY site, record_type
"""
