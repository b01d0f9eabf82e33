"""Controller command output parsed as Spark jobs over a table of captures.

Each capture (controller, cycle, command, output) is split into numbered
lines with ``posexplode``; every parser is then a set of column expressions
and windows partitioned by capture (one command's output, a bounded text).
Shapes handled:

* ruled tables: a header line underlined by dash runs that give the column
  spans; rows follow until an empty line or the end of the text;
* dotted detail blocks: ``name.... value`` lines, nested by indentation
  under title lines, with ``....`` continuation lines;
* spaced tables: columns start after two or more spaces in the header;
* per-core CPU load: ``Individual CPU load: a%/b%, ...``.

A capture that failed, has no output or holds a malformed ruled table is
quarantined with a reason and yields no parsed rows; the rest carry on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.sources.tables import read_position, read_table

CAPTURE = ("capture_id", "controller", "cycle", "command")

# Index column of each summary command.
SUMMARY_INDEX = {
    "show ap summary": "AP Name",
    "show client summary": "MAC Address",
    "show rogue client summary": "MAC Address",
    "show rogue ap summary": "MAC Address",
}
# Characters of an AP name that an AP summary shows.
LISTED_NAME_WIDTH = 40
PROCESS_CPU_COMMAND = "show process cpu"
CORE_LOAD_PREFIX = "Individual CPU load:"
# Detail blocks gathered per AP, as the command words before the AP name.
AP_SECTIONS = ("config 802.11a", "config 802.11b", "config general", "channel",
               "stats 802.11a", "stats 802.11b", "auto-rf 802.11a", "auto-rf 802.11b")
# Detail blocks gathered once per controller and cycle.
CONTROLLER_SECTIONS = {"show radius auth statistics": "radius_auth",
                       "show radius acct statistics": "radius_acct",
                       "show dhcp stats": "dhcp"}
KEY_VALUE_MARK = "...."


def capture_lines(captures: DataFrame) -> DataFrame:
    """One row per line of every capture with output: (capture columns, ln, line).

    CRLF counts as a line break; ``ln`` numbers lines from 0.
    """
    ok = captures.where(F.col("error").isNull() & F.col("output").isNotNull())
    return ok.select(*CAPTURE, F.posexplode(F.split("output", "\n")).alias("ln", "raw")) \
        .select(*CAPTURE, "ln", F.regexp_replace("raw", "\r$", "").alias("line"))


# ---------------------------------------------------------------- ruled tables

def _runs(ruler: str) -> Column:
    n = f"length({ruler})"
    starts = (f"filter(sequence(1, greatest({n}, 1)), i -> substr({ruler}, i, 1) = '-' "
              f"AND (i = 1 OR substr({ruler}, i - 1, 1) = ' '))")
    ends = (f"filter(sequence(1, greatest({n}, 1)), i -> substr({ruler}, i, 1) = '-' "
            f"AND (i = {n} OR substr({ruler}, i + 1, 1) = ' '))")
    return F.expr(f"arrays_zip({starts}, {ends})").cast(
        "array<struct<s:int,e:int>>")


def _cut(line: str, spans: str) -> Column:
    """Trimmed text of ``line`` under each span."""
    return F.expr(f"transform({spans}, x -> trim(substr({line}, x.s, x.e - x.s + 1)))")


def ruled_table_lines(lines: DataFrame) -> DataFrame:
    """Classify lines of ruled tables.

    Adds ``kind`` (ruler, row, other), the table's ruler line ``tbl_ln``,
    header names and spans, the cells of rows, and ``bad`` when the line
    breaks the table rules (ruler inside a table, empty header name or cell).
    A line of dashes without a header line directly above it is plain text.
    """
    w = Window.partitionBy("capture_id").orderBy("ln")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_empty = F.col("line") == ""
    dashes = F.col("line").contains("-") & F.col("line").rlike(r"^[ -]+$")
    staged = lines.select("*", is_empty.alias("__empty"), dashes.alias("__dashes"))
    # A table opens where a line of dashes directly follows its header line.
    above = F.lag(F.when(~F.col("__empty") & ~F.col("__dashes"), F.col("line"))).over(w)
    staged = staged.withColumn("__header", F.when(F.col("__dashes"), above))
    opened, empty = F.when(F.col("__header").isNotNull(), F.col("ln")), F.when(F.col("__empty"), F.col("ln"))

    def within(span):
        start, end = F.max(opened).over(span), F.max(empty).over(span)
        return start.isNotNull() & (end.isNull() | (start > end))

    staged = staged.select("*", within(before).alias("__inside"), within(upto).alias("__in_table"))
    staged = staged.withColumn("__ruler", F.col("__dashes") & F.col("__in_table"))
    kind = (F.when(F.col("__ruler"), "ruler")
            .when(~F.col("__empty") & F.col("__in_table"), "row").otherwise("other"))
    staged = staged.withColumn("kind", kind)
    staged = staged.withColumn("__spans", F.when(F.col("__ruler"), _runs("line")))
    staged = staged.withColumn("__names", F.when(F.col("__ruler"), _cut("__header", "__spans")))
    table = F.last(F.when(F.col("__ruler"), F.struct(
        F.col("ln").alias("tbl_ln"), F.col("__spans").alias("spans"),
        F.col("__names").alias("names"))), ignorenulls=True).over(upto)
    staged = staged.withColumn("__t", table)
    cells = F.when(F.col("kind") == "row", _cut("line", "__t.spans"))
    staged = staged.withColumn("cells_list", cells)
    bad_ruler = F.col("__ruler") & (F.col("__inside") | F.exists("__names", lambda x: x == ""))
    bad_row = (F.col("kind") == "row") & F.exists("cells_list", lambda x: x == "")
    return staged.select(*CAPTURE, "ln", "line", "kind", F.col("__t.tbl_ln").alias("tbl_ln"),
                         F.col("__t.names").alias("names"), "cells_list",
                         (bad_ruler | bad_row).alias("bad"))


def _last_wins_map(keys: Column, values: Column) -> Column:
    """Map from parallel arrays; a repeated key keeps its last value."""
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    keep = F.filter(pairs, lambda x, i: i == F.size(keys) - F.array_position(F.reverse(keys), x["k"]))
    return F.map_from_entries(keep)


def bad_captures(classified: DataFrame) -> DataFrame:
    """Captures whose ruled tables break the rules."""
    return classified.where(F.col("bad")).select("capture_id").distinct()


def ruled_tables(classified: DataFrame) -> DataFrame:
    """Every table row as (capture_id, tbl, row, cells), tables and rows from 0.

    Captures with a malformed table yield nothing.
    """
    good = classified.join(bad_captures(classified), "capture_id", "left_anti")
    rows = good.where(F.col("kind") == "row")
    rulers = good.where(F.col("kind") == "ruler").select(
        "capture_id", F.col("ln").alias("tbl_ln"),
        (F.row_number().over(Window.partitionBy("capture_id").orderBy("ln")) - 1)
        .cast("int").alias("tbl"))
    numbered = rows.withColumn("row", (F.row_number().over(
        Window.partitionBy("capture_id", "tbl_ln").orderBy("ln")) - 1).cast("int"))
    out = numbered.join(rulers, ["capture_id", "tbl_ln"])
    return out.select(*CAPTURE, "tbl", "row", "ln",
                      _last_wins_map(F.col("names"), F.col("cells_list")).alias("cells"))


def keyed_rows(tables: DataFrame, index_of_command: Column) -> DataFrame:
    """Rows of each capture's one table holding its index column, keyed by it.

    Zero or several such tables give nothing; a repeated index keeps the
    last row. The index column is removed from the cells.
    """
    withidx = tables.withColumn("__index", index_of_command)
    having = withidx.where(F.map_contains_key("cells", F.col("__index")))
    counts = having.groupBy("capture_id").agg(F.count_distinct("tbl").alias("__tables"))
    one = having.join(counts.where(F.col("__tables") == 1), "capture_id", "left_semi")
    keyed = one.withColumn("index_value", F.col("cells")[F.col("__index")])
    last = keyed.groupBy(*CAPTURE, "index_value").agg(F.max_by("cells", "row").alias("cells"),
                                                       F.first("__index").alias("__index"))
    return last.select(*CAPTURE, "index_value",
                       F.map_filter("cells", lambda k, v: k != F.col("__index")).alias("cells"))


def summary_index() -> Column:
    """Index column of a summary command, from ``SUMMARY_INDEX``."""
    expr = F.lit(None).cast("string")
    for cmd, idx in SUMMARY_INDEX.items():
        expr = F.when(F.col("command") == cmd, F.lit(idx)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- detail blocks

_FRAME = "struct<base:int,title:string,path:array<string>,occ:array<bigint>,last:bigint>"
_ITEM = "struct<ln:bigint,kv:bigint,path:array<string>,occ:array<bigint>,name:string,value:string>"


def detail_items(lines: DataFrame) -> DataFrame:
    """Dotted ``name.... value`` lines as (capture, path, name, value).

    The fold keeps a stack of open blocks (indent, last title, path, last
    value line); a nested ``aggregate`` over ``array(1)`` first closes and
    opens blocks for the line, then files it as a title or a value.

    The echoed command (first line) is skipped. A deeper indentation opens a
    block under the last title of the enclosing level (or merges into it if
    there is none); a shallower one closes blocks. A line starting with a dot
    extends the previous value of its block. A repeated name keeps the last,
    and a repeated block title replaces the whole earlier block.
    """
    body = lines.where(F.col("ln") > 0).select(
        "capture_id", F.col("ln").cast("long").alias("ln"),
        F.length(F.regexp_extract("line", r"^( *)", 1)).alias("ind"),
        F.regexp_replace("line", r"^ +", "").alias("text"))
    per_capture = body.groupBy("capture_id").agg(
        F.sort_array(F.collect_list(F.struct("ln", "ind", "text"))).alias("ls"))
    fold = f"""
    aggregate(
      filter(ls, l -> trim(l.text) != ''),
      named_struct(
        'stack', array(named_struct('base', coalesce(ls[0].ind, 0), 'title', CAST(NULL AS STRING),
                                    'path', CAST(array() AS ARRAY<STRING>),
                                    'occ', CAST(array() AS ARRAY<BIGINT>),
                                    'last', CAST(NULL AS BIGINT))),
        'out', CAST(array() AS ARRAY<{_ITEM}>)),
      (acc, l) -> CASE
        WHEN startswith(l.text, '.') THEN named_struct(
          'stack', acc.stack,
          'out', CASE WHEN element_at(acc.stack, -1).last IS NULL THEN acc.out
                      ELSE concat(acc.out, array(named_struct(
                        'ln', l.ln, 'kv', element_at(acc.stack, -1).last,
                        'path', element_at(acc.stack, -1).path,
                        'occ', element_at(acc.stack, -1).occ, 'name', CAST(NULL AS STRING),
                        'value', ltrim(substr(l.text, length(l.text) - locate('....', reverse(l.text)) + 2)))))
                 END)
        ELSE (
          aggregate(array(1), named_struct(
              'stack', filter(acc.stack, (f, i) -> i = 0 OR f.base <= l.ind), 'out', acc.out),
            (a2, one) -> named_struct(
              'stack', CASE WHEN l.ind > element_at(a2.stack, -1).base
                            THEN concat(a2.stack, array(named_struct(
                              'base', l.ind, 'title', CAST(NULL AS STRING),
                              'path', CASE WHEN element_at(a2.stack, -1).title IS NULL
                                           THEN element_at(a2.stack, -1).path
                                           ELSE concat(element_at(a2.stack, -1).path,
                                                       array(element_at(a2.stack, -1).title)) END,
                              'occ', CASE WHEN element_at(a2.stack, -1).title IS NULL
                                          THEN element_at(a2.stack, -1).occ
                                          ELSE concat(element_at(a2.stack, -1).occ, array(l.ln)) END,
                              'last', CAST(NULL AS BIGINT))))
                            ELSE a2.stack END,
              'out', a2.out),
            a3 -> CASE
              WHEN locate('....', l.text) = 0 THEN named_struct(
                'stack', concat(slice(a3.stack, 1, size(a3.stack) - 1), array(named_struct(
                  'base', element_at(a3.stack, -1).base, 'title', l.text,
                  'path', element_at(a3.stack, -1).path, 'occ', element_at(a3.stack, -1).occ,
                  'last', element_at(a3.stack, -1).last))),
                'out', a3.out)
              ELSE named_struct(
                'stack', concat(slice(a3.stack, 1, size(a3.stack) - 1), array(named_struct(
                  'base', element_at(a3.stack, -1).base, 'title', element_at(a3.stack, -1).title,
                  'path', element_at(a3.stack, -1).path, 'occ', element_at(a3.stack, -1).occ,
                  'last', l.ln))),
                'out', concat(a3.out, array(named_struct(
                  'ln', l.ln, 'kv', l.ln, 'path', element_at(a3.stack, -1).path,
                  'occ', element_at(a3.stack, -1).occ,
                  'name', substr(l.text, 1, locate('....', l.text) - 1),
                  'value', trim(substr(l.text, length(l.text) - locate('....', reverse(l.text)) + 2))))))
            END)
        )
      END,
      acc -> acc.out)
    """
    items = per_capture.select("capture_id", F.explode(F.expr(fold)).alias("it")).select(
        "capture_id", "it.*")
    # Continuations join their value in line order.
    joined = items.groupBy("capture_id", "kv").agg(
        F.min_by("path", "ln").alias("path"), F.min_by("occ", "ln").alias("occ"),
        F.min_by("name", "ln").alias("name"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ln", "value"))),
                                 lambda x: x["value"]), "").alias("value"))
    last = _replaced_blocks_dropped(joined).groupBy("capture_id", "path", "name").agg(
        F.max_by("value", "kv").alias("value"))
    return last


def _replaced_blocks_dropped(values: DataFrame) -> DataFrame:
    """Drop values that a later write of the same key replaced.

    Like assignments into nested maps: a value line writes its name into the
    block that holds it, and a titled block writes its title into its parent
    block (``occ`` lists the first lines of a value's enclosing titled
    blocks; 0 stands for the top). Per (capture, block, key) the last write
    wins, so a repeated title replaces the whole earlier block. Each value
    row carries its own write and those of its enclosing blocks; it is kept
    when none of them lost.
    """
    block_writes = F.transform("occ", lambda o, j: F.struct(
        F.when(j == 0, F.lit(0).cast("long")).otherwise(F.element_at("occ", j)).alias("block"),
        F.element_at("path", j + 1).alias("key"), o.alias("line")))
    own_write = F.struct(
        F.coalesce(F.try_element_at("occ", F.lit(-1)), F.lit(0).cast("long")).alias("block"),
        F.col("name").alias("key"), F.col("kv").alias("line"))
    writes = values.select("capture_id", "kv", "path", "name", "value",
                           F.explode(F.concat(block_writes, F.array(own_write))).alias("w"))
    last = F.max(F.col("w.line")).over(Window.partitionBy("capture_id", "w.block", "w.key"))
    flagged = writes.withColumn("__lost", F.col("w.line") < last)
    kept = flagged.groupBy("capture_id", "kv").agg(
        F.max("__lost").alias("__lost"), F.any_value("path").alias("path"),
        F.any_value("name").alias("name"), F.any_value("value").alias("value"))
    return kept.where(~F.col("__lost")).select("capture_id", "kv", "path", "name", "value")


def details_map(items: DataFrame) -> DataFrame:
    """One map per capture: ``path/name`` -> value (path levels joined by ``/``)."""
    key = F.when(F.size("path") == 0, F.col("name")) \
        .otherwise(F.concat_ws("/", F.array_join("path", "/"), F.col("name")))
    return items.groupBy("capture_id").agg(
        F.map_from_entries(F.collect_list(F.struct(key, F.col("value")))).alias("details"))


# ---------------------------------------------------------------- spaced tables and CPU

def spaced_tables(lines: DataFrame, command: str = PROCESS_CPU_COMMAND) -> DataFrame:
    """Fixed-width table of each capture of ``command``: (capture, line, cells).

    Lines are left-trimmed; empty lines and the echoed command are skipped;
    the next line is the header, whose columns start at offset 0 and after
    each run of two or more spaces. Data lines are cut at the header length.
    """
    rows = lines.where(F.col("command") == command).select(
        *CAPTURE, "ln", F.regexp_replace("line", r"^ +", "").alias("text")).where(
        F.col("text") != "")
    w = Window.partitionBy("capture_id").orderBy("ln")
    rows = rows.withColumn("__k", F.row_number().over(w) - 1).where(F.col("__k") >= 1)
    header = F.first(F.when(F.col("__k") == 1, F.col("text")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.withColumn("__h", header)
    starts = F.expr("concat(array(1), filter(sequence(3, greatest(length(__h), 3)), "
                    "i -> substr(__h, i, 1) != ' ' AND substr(__h, i - 2, 2) = '  '))")
    rows = rows.withColumn("__b", F.concat(starts, F.array(F.length("__h") + 1)))
    spans = F.expr("transform(sequence(1, size(__b) - 1), "
                   "j -> named_struct('s', __b[j - 1], 'e', __b[j] - 1))")
    rows = rows.withColumn("__spans", spans)
    names = _cut("__h", "__spans")
    cells = _cut("text", "__spans")
    data = rows.where(F.col("__k") >= 2)
    return data.select(*CAPTURE, (F.col("__k") - 2).cast("int").alias("line"),
                       _last_wins_map(names, cells).alias("cells"))


def process_cpu(spaced: DataFrame) -> DataFrame:
    """Per capture, each process name with its integer CPU use; the later line wins.

    The next column's text may begin inside the CPU cell, so only the part before
    the first space counts: ``39 (`` gives 39. Text that is no integer gives NULL.
    """
    named = spaced.select("capture_id", "controller", "cycle", "line",
                          F.col("cells")["Name"].alias("name"),
                          F.substring_index(F.col("cells")["CPU Use"], " ", 1).try_cast("int").alias("cpu_use"))
    return (named.where(F.col("name").isNotNull())
            .groupBy("capture_id", "controller", "cycle", "name")
            .agg(F.max_by("cpu_use", "line").alias("cpu_use")))


def core_load(lines: DataFrame) -> DataFrame:
    """One (core, average, peak) per ``a%/b%`` item of the first per-core load line."""
    hit = lines.select("capture_id", "ln", F.trim("line").alias("t")).where(
        F.col("t").startswith(CORE_LOAD_PREFIX))
    first = hit.groupBy("capture_id").agg(F.min_by("t", "ln").alias("t"))
    items = first.select("capture_id", F.posexplode(F.split(
        F.substr("t", F.lit(len(CORE_LOAD_PREFIX) + 1)), ",")).alias("core", "item"))
    pattern = r"^\s*(\d+)%/(\d+)%\s*$"
    ok = items.where(F.col("item").rlike(pattern))
    return ok.select("capture_id", F.col("core").cast("int"),
                     F.regexp_extract("item", pattern, 1).try_cast("int").alias("average"),
                     F.regexp_extract("item", pattern, 2).try_cast("int").alias("peak"))


# ---------------------------------------------------------------- quarantine and documents

def quarantine(captures: DataFrame, classified: DataFrame) -> DataFrame:
    """Captures that failed, have no output or hold a malformed ruled table."""
    bad = bad_captures(classified).withColumn("__bad", F.lit(True))
    tagged = captures.join(bad, "capture_id", "left")
    reason = (F.when(F.col("error").isNotNull(), "failed")
              .when(F.col("output").isNull(), "no_output")
              .when(F.col("__bad"), "bad_table"))
    return tagged.where(reason.isNotNull()).select(*CAPTURE, reason.alias("reason"))


def parsed_lines(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of captures that pass quarantine, and the ruled-table classification."""
    lines = capture_lines(captures)
    classified = ruled_table_lines(lines)
    good = lines.join(bad_captures(classified), "capture_id", "left_anti")
    return good, classified


def summary_detail(keyed: DataFrame, details: DataFrame, captures: DataFrame) -> DataFrame:
    """Client and rogue summary rows with the detail block of each MAC address.

    The detail command is the summary's ``show ... detail(ed) <mac>``
    counterpart in the same controller and cycle; a missing or failed detail
    gives an empty map.
    """
    kinds = {"show client summary": ("client", r"^show client detail (\S+)$"),
             "show rogue client summary": ("rogue_client", r"^show rogue client detailed (\S+)$"),
             "show rogue ap summary": ("rogue_ap", r"^show rogue ap detailed (\S+)$")}
    kind = F.lit(None).cast("string")
    for cmd, (k, _) in kinds.items():
        kind = F.when(F.col("command") == cmd, F.lit(k)).otherwise(kind)
    summaries = keyed.withColumn("kind", kind).where(F.col("kind").isNotNull())
    dkind, dmac = F.lit(None).cast("string"), F.lit(None).cast("string")
    for _, (k, pattern) in kinds.items():
        hit = F.col("command").rlike(pattern)
        dkind = F.when(hit, F.lit(k)).otherwise(dkind)
        dmac = F.when(hit, F.regexp_extract("command", pattern, 1)).otherwise(dmac)
    det = (captures.select("capture_id", "controller", "cycle", dkind.alias("kind"),
                           dmac.alias("index_value"))
           .where(F.col("kind").isNotNull())
           .join(details, "capture_id", "left")
           .groupBy("controller", "cycle", "kind", "index_value")
           .agg(F.max_by("details", "capture_id").alias("details")))
    out = summaries.join(det, ["controller", "cycle", "kind", "index_value"], "left")
    empty = F.create_map().cast("map<string,string>")
    return out.select("controller", "cycle", "kind", F.col("index_value").alias("mac"),
                      F.col("cells").alias("summary"),
                      F.coalesce("details", empty).alias("details"))


def ap_inventory(keyed: DataFrame, details: DataFrame, captures: DataFrame) -> DataFrame:
    """Per AP of an AP summary: its summary row and its detail blocks by section."""
    aps = keyed.where(F.col("command") == "show ap summary")
    pattern = r"^show ap (" + "|".join(s.replace(".", r"\.") for s in AP_SECTIONS) + r") (.+)$"
    det = (captures.where(F.col("command").rlike(pattern))
           .select("capture_id", "controller", "cycle",
                   F.regexp_extract("command", pattern, 1).alias("section"),
                   F.regexp_extract("command", pattern, 2).alias("index_value"))
           .join(details, "capture_id", "left")
           .groupBy("controller", "cycle", "index_value", "section")
           .agg(F.max_by(F.coalesce("details", F.create_map().cast("map<string,string>")),
                         "capture_id").alias("details"))
           .groupBy("controller", "cycle", "index_value")
           .agg(F.map_from_entries(F.collect_list(F.struct("section", "details"))).alias("sections")))
    out = aps.join(det, ["controller", "cycle", "index_value"], "left")
    empty = F.create_map().cast("map<string,map<string,string>>")
    return out.select("controller", "cycle", F.col("index_value").alias("apName"),
                      F.col("cells").alias("summary"), F.coalesce("sections", empty).alias("sections"))


def _any_one(value: Column) -> Column:
    """One value of a group, chosen deterministically (maps are not orderable)."""
    return F.max_by(value, F.to_json(value))


def controller_snapshot(inventory: DataFrame, clients: DataFrame, details: DataFrame,
                        captures: DataFrame) -> DataFrame:
    """One JSON document per controller and cycle with every gathered section."""
    keys = ["controller", "cycle"]
    frames = captures.select(*keys).distinct()
    # One entry per AP or MAC: several captures of a cycle may list it.
    ap_once = inventory.groupBy(*keys, "apName").agg(
        _any_one(F.struct("summary", "sections")).alias("info"))
    aps = ap_once.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct("apName", "info"))).alias("aps"))
    mac_once = clients.groupBy(*keys, "kind", "mac").agg(
        _any_one(F.struct("summary", "details")).alias("info"))
    per_kind = mac_once.groupBy(*keys, "kind").agg(F.map_from_entries(F.collect_list(
        F.struct("mac", "info"))).alias("m"))
    pivot = per_kind.groupBy(*keys).agg(*[
        F.max_by("m", F.when(F.col("kind") == k, F.lit(1))).alias(k)
        for k in ("client", "rogue_client", "rogue_ap")])
    sec = F.lit(None).cast("string")
    for cmd, name in CONTROLLER_SECTIONS.items():
        sec = F.when(F.col("command") == cmd, F.lit(name)).otherwise(sec)
    singles = (captures.select("capture_id", *keys, sec.alias("section"))
               .where(F.col("section").isNotNull()).join(details, "capture_id", "left")
               .groupBy(*keys).agg(*[
                   F.max_by("details", F.when(F.col("section") == n, F.col("capture_id")))
                   .alias(n) for n in CONTROLLER_SECTIONS.values()]))
    doc = frames.join(aps, keys, "left").join(pivot, keys, "left").join(singles, keys, "left")
    body = F.struct(F.col("aps").alias("ap_stats"), F.col("client").alias("clnt_stats"),
                    F.col("rogue_ap").alias("rogue_aps_stats"),
                    F.col("rogue_client").alias("rogue_clnt_stats"),
                    F.struct(F.col("radius_auth").alias("auth"),
                             F.col("radius_acct").alias("acc")).alias("radius_stats"),
                    F.col("dhcp").alias("dhcp_stats"))
    return doc.select(*keys, F.to_json(body).alias("document"))


def ap_inventory_reconcile(ap_records: DataFrame, tables: DataFrame) -> DataFrame:
    """Compare the APs that controllers list with those of the management inventory.

    One row per MAC found in either, compared without regard to case. ``api_name`` is
    the name read last, ``listed_name`` that of the latest listing, ``listings`` the
    number of captures that list the AP. ``state`` says where it was found: ``both``,
    ``api_only`` or ``listed_only``. Listings cut names to their column, so ``same_name``
    compares with as much of the inventory's name; it is NULL unless both have the AP.
    """
    known = (ap_records.where((F.col("record_type") == "AccessPointDetails") & F.col("macAddress").isNotNull()
                              & F.col("name").isNotNull())
             .groupBy(F.lower("macAddress").alias("mac"))
             .agg(F.max_by("name", F.struct("site", read_position(), "name")).alias("api_name")))
    mac, name = F.col("cells")["Ethernet MAC"], F.col("cells")["AP Name"]
    listed = (tables.where((F.col("command") == "show ap summary") & (mac != "") & name.isNotNull())
              .groupBy(F.lower(mac).alias("mac"))
              .agg(F.max_by(name, F.struct("cycle", "capture_id", "ln")).alias("listed_name"),
                   F.count_distinct("capture_id").alias("listings")))
    api, seen = F.col("api_name"), F.col("listed_name")
    state = F.when(seen.isNull(), "api_only").when(api.isNull(), "listed_only").otherwise("both")
    shown = F.trim(F.substring(F.trim(api), 1, LISTED_NAME_WIDTH))
    return known.join(listed, "mac", "full").select(
        "mac", state.alias("state"), "api_name", "listed_name", (seen == shown).alias("same_name"),
        F.coalesce("listings", F.lit(0)).alias("listings"))


# ---------------------------------------------------------------- jobs

def _captures(spark, root):
    return read_table(spark, root, "cli_captures")


def _tables(captures):
    lines = capture_lines(captures)
    return ruled_tables(ruled_table_lines(lines))


def _details(captures):
    good, _ = parsed_lines(captures)
    return details_map(detail_items(good))


def run_cli_ruled_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every dash-ruled table."""
    return _tables(_captures(spark, root)).select("capture_id", "tbl", "row", "cells")


def run_cli_keyed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Summary table rows keyed by their index column."""
    return keyed_rows(_tables(_captures(spark, root)), summary_index()).select(
        "capture_id", "index_value", "cells")


def run_cli_details(spark: SparkSession, root: str) -> DataFrame:
    """(path, name, value) rows of every detail block."""
    good, _ = parsed_lines(_captures(spark, root))
    return detail_items(good).select("capture_id", "path", "name", "value")


def run_cli_spaced_tables(spark: SparkSession, root: str) -> DataFrame:
    """Process tables parsed by their header offsets."""
    good, _ = parsed_lines(_captures(spark, root))
    return spaced_tables(good).select("capture_id", "line", "cells")


def run_cli_process_cpu(spark: SparkSession, root: str) -> DataFrame:
    """CPU use per process and capture."""
    good, _ = parsed_lines(_captures(spark, root))
    return process_cpu(spaced_tables(good))


def run_cli_core_load(spark: SparkSession, root: str) -> DataFrame:
    """Average and peak load per CPU core and capture."""
    good, _ = parsed_lines(_captures(spark, root))
    return core_load(good)


def run_cli_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Captures left out of parsing, with the reason."""
    captures = _captures(spark, root)
    return quarantine(captures, ruled_table_lines(capture_lines(captures)))


def run_cli_summary_detail(spark: SparkSession, root: str) -> DataFrame:
    """Client and rogue summary rows with their detail blocks."""
    captures = _captures(spark, root)
    keyed = keyed_rows(_tables(captures), summary_index())
    return summary_detail(keyed, _details(captures), captures)


def run_cli_ap_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per AP summary rows with their detail blocks."""
    captures = _captures(spark, root)
    keyed = keyed_rows(_tables(captures), summary_index())
    return ap_inventory(keyed, _details(captures), captures)


def run_ap_inventory_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Every AP of the management inventory and the controllers' listings."""
    return ap_inventory_reconcile(read_table(spark, root, "ap_records"), _tables(_captures(spark, root)))


def run_controller_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per controller and cycle."""
    captures = _captures(spark, root)
    keyed = keyed_rows(_tables(captures), summary_index())
    details = _details(captures)
    return controller_snapshot(ap_inventory(keyed, details, captures),
                               summary_detail(keyed, details, captures), details, captures)
