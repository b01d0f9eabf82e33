"""SNMP walks and notifications on streams.

``foreachBatch`` applies the batch jobs of :mod:`airtrace.plans.snmp` and
writes the JSON lines of that batch to a folder named by the batch id (a
retried batch replaces its own output). Each landed trap file holds whole
notifications, and a trap is emitted in the batch it arrives in. A cycle's
bindings may lie in several files: they wait until the agent's next cycle
lands or the run ends, and give one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators.dimension import materialise, sized_broadcast
from airtrace.plans.snmp import (catalogue_prefixes, distinct_oids, oid_subtree, resolve_against,
                                 snmp_log, snmp_snapshot, trap_events)
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table, stream_path
from airtrace.streaming.open_groups import OpenGroups

VARBIND_SCHEMA = ("agent string, cycle long, root_oid string, pos long, ts long, oid string, "
                  "value string")
TRAP_SCHEMA = ("trap_id long, ts long, src_ip string, pdu_type string, pos int, oid string, "
               "value_type string, value string")
LOG_SCHEMA = "agent string, ts long, value string, kind string"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _walk_batch(spark, cat, agents, out_dir):
    def handle(cycles: DataFrame, name: str) -> None:
        kept = oid_subtree(cycles)
        resolved = resolve_against(distinct_oids(cycles, _empty(spark, TRAP_SCHEMA)), cat)
        snaps = snmp_snapshot(kept, resolved)
        log = snmp_log(snaps, trap_events(_empty(spark, TRAP_SCHEMA), resolved), agents)
        log.withColumn("kind", F.lit("snapshot")).write.mode("overwrite") \
            .parquet(f"{out_dir}/{name}")
    return handle


def _trap_batch(spark, cat, agents, out_dir):
    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_against(distinct_oids(_empty(spark, VARBIND_SCHEMA), batch), cat)
        events = trap_events(batch, resolved)
        empty_snaps = spark.createDataFrame(
            [], "agent string, cycle long, end_ts long, scalars map<string,string>, "
                "tables map<string,map<string,map<string,string>>>")
        log = snmp_log(empty_snaps, events, agents)
        log.withColumn("kind", F.lit("trap")).write.mode("overwrite") \
            .parquet(f"{out_dir}/b{batch_id:010d}")
    return handle


def run_snmp_stream(spark: SparkSession, walks_dir: str, traps_dir: str, catalog: DataFrame,
                    agents: DataFrame, work_dir: str, walk_pattern: str = "*.parquet",
                    trap_pattern: str = "*.parquet", close_last: bool = True) -> str:
    """Process new walk and trap files; returns the log folder (``<work_dir>/log``).

    The catalogue prefixes and the agents are static: they are written and
    size-checked once here, not again in every micro-batch. Pass
    ``close_last=False`` while the latest cycles may still be incomplete.
    """
    log = f"{work_dir}/log"
    cat = sized_broadcast(catalogue_prefixes(catalog))
    agents = materialise(agents, "agents")
    walks = spark.readStream.schema(VARBIND_SCHEMA).option("pathGlobFilter", walk_pattern) \
        .parquet(walks_dir)
    traps = spark.readStream.schema(TRAP_SCHEMA).option("pathGlobFilter", trap_pattern) \
        .parquet(traps_dir)
    q2 = (traps.writeStream.foreachBatch(_trap_batch(spark, cat, agents, f"{log}/traps"))
          .option("checkpointLocation", f"{work_dir}/checkpoints/traps")
          .trigger(availableNow=True).start())
    cycles = OpenGroups(walks, f"{work_dir}/open-cycles", ["agent"], "cycle")
    cycles.run(_walk_batch(spark, cat, agents, f"{log}/walks"), f"{work_dir}/checkpoints/walks", close_last)
    q2.awaitTermination()
    return log


def read_snmp_log(spark: SparkSession, log: str) -> DataFrame:
    """Snapshots and trap events emitted so far: (agent, kind, ts, value)."""
    walks = spark.read.schema(LOG_SCHEMA).parquet(f"{log}/walks/b*")
    traps = spark.read.schema(LOG_SCHEMA).parquet(f"{log}/traps/b*")
    return walks.unionByName(traps).select("agent", "kind", "ts", "value")


def run_stream_snmp(spark: SparkSession, root: str) -> DataFrame:
    """Stream the walk and trap tables and read back the emitted JSON lines."""
    log = run_snmp_stream(spark, stream_path(root, "varbinds"), stream_path(root, "trap_varbinds"), read_table(spark, root, "oid_catalog"),
                          read_table(spark, root, "agents"), scratch_dir(spark, "snmp-stream"))
    return read_snmp_log(spark, log)
