"""Continuous ingest of landed API pages into the deduplicated archive.

Two checkpointed streaming queries:

1. **audit**: the pages of a poll wait until a later poll of the same site and
   type lands, or the run ends, and are then audited together; the kept pages
   are unnested and stamped, and the entities are written to a folder named by
   the batch id, so a retried batch replaces its own output;
2. **dedup**: ids and poll times alone are grouped by (site, record type, bucket of
   ids), and ``applyInPandasWithState`` keeps the last emission time of the bucket's ids.
   An id is forgotten once its last emission is too old to suppress a later sighting, so
   the state follows the ids of one window, not those ever seen. The chosen sightings are
   joined to their payloads and written as JSON Lines by site and record type, to a
   folder named by the batch id.

Run to completion with ``availableNow``, the archive equals the batch
result of :func:`airtrace.plans.ingest.emitted_records` over the same pages,
whatever the file split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airtrace.operators.dimension import materialise
from airtrace.plans.ingest import (TTL_MS, archive_time, page_verdicts, parse_pages,
                                   rejected_pages, strip_meta, unnest)
from airtrace.functions.time import whole_seconds_ms
from airtrace.session import scratch_dir
from airtrace.sources.tables import stream_path
from airtrace.streaming.open_groups import OpenGroups

PAGES_SCHEMA = ("site string, record_type string, poll_ts long, prev_poll_ts long, "
                "page_no int, body string")
ENTITY_SCHEMA = ("site string, record_type string, poll_ts long, prev_poll_ts long, "
                 "page_no int, pos int, record_id long, ts long, local_ts long, payload string, part string")
CHOSEN_SCHEMA = "poll_ts long, page_no int, pos int, site string, record_type string, part string"
ARCHIVE_SCHEMA = ("site string, record_type string, poll_ts long, record_id long, ts long, "
                  "local_ts long, payload string")
STATE_SCHEMA = "ids binary, emitted binary"
# Buckets that share the ids of one site and record type.
ID_BUCKETS = 64
ARCHIVE_COLUMNS = ("site", "record_type", "poll_ts", "record_id", "ts", "local_ts", "payload")


def stamped_entities(pages: DataFrame) -> DataFrame:
    """Entities of the kept pages with event time, collection time and clean payload."""
    kept = unnest(page_verdicts(parse_pages(pages)).where(F.col("kept")))
    ts = archive_time(F.col("record_type"), F.col("payload"), F.col("poll_ts"))
    return kept.where(F.col("record_id").isNotNull()).select(
        "site", "record_type", "poll_ts", "prev_poll_ts", "page_no", "pos", "record_id",
        ts.alias("ts"), whole_seconds_ms(F.col("poll_ts")).alias("local_ts"),
        strip_meta(F.col("payload")).alias("payload"))


def _audit_polls(entities_dir: str, rejects_dir: str):
    def handle(polls: DataFrame, name: str) -> None:
        stamped_entities(polls).withColumn("part", F.lit(name)).write.mode("overwrite").parquet(f"{entities_dir}/{name}")
        rejected_pages(polls).write.mode("overwrite").parquet(f"{rejects_dir}/{name}")
    return handle


def choose_sightings(rows: pd.DataFrame, last: dict[int, int], window_ms: int) -> np.ndarray:
    """Places of the emitted sightings among ``rows``; ``last`` holds each id's last emission and follows.

    A sighting is emitted when its id was never emitted, or when the last emission is
    older than the poll's previous poll time minus the window. Later polls have no earlier
    previous poll, so ids beyond that time can suppress nothing more and are removed.
    """
    order = np.lexsort((rows["pos"], rows["page_no"], rows["poll_ts"]))
    ids, polls = rows["record_id"].to_numpy()[order], rows["poll_ts"].to_numpy()[order]
    # Without a previous poll nothing has expired.
    expiry = (rows["prev_poll_ts"] - window_ms).fillna(-np.inf).to_numpy(float)[order]
    chosen = []
    for i, (record_id, poll, expired) in enumerate(zip(ids.tolist(), polls.tolist(), expiry.tolist())):
        before = last.get(record_id)
        if before is None or before < expired:
            last[record_id] = poll
            chosen.append(i)
    horizon = expiry.max(initial=-np.inf)
    for record_id in [i for i, emitted in last.items() if emitted < horizon]:
        del last[record_id]
    return order[chosen]


def ttl_state_fn(window_ms: int = TTL_MS):
    """The state function of one bucket of ids, see :func:`choose_sightings`."""
    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True)
        ids, emitted = (np.frombuffer(b, np.int64).tolist() for b in (state.get if state.exists else (b"", b"")))
        last = dict(zip(ids, emitted))
        chosen = rows.iloc[choose_sightings(rows, last, window_ms)]
        state.update(tuple(np.array(list(part), np.int64).tobytes() for part in (last.keys(), last.values())))
        yield chosen[["poll_ts", "page_no", "pos", "site", "record_type", "part"]]
    return fn


def _write_chosen(entities_dir: str, archive: str):
    """Writes a batch's chosen sightings with their payloads, read from the folders they came from."""
    def write(chosen: DataFrame, batch_id: int) -> None:
        chosen = materialise(chosen, "chosen-sightings")
        parts = [r["part"] for r in chosen.select("part").distinct().collect()]
        if not parts:
            return
        entities = chosen.sparkSession.read.schema(ENTITY_SCHEMA).parquet(*[f"{entities_dir}/{p}" for p in parts])
        keys = ["site", "record_type", "poll_ts", "page_no", "pos"]
        (entities.join(chosen.select(*keys), keys, "left_semi").select(*ARCHIVE_COLUMNS)
         .write.mode("overwrite").partitionBy("site", "record_type").json(f"{archive}/batch={batch_id}"))
    return write


def run_ingest(spark: SparkSession, pages_dir: str, work_dir: str, pattern: str = "*.parquet",
               window_ms: int = TTL_MS, max_files_per_trigger: int | None = None,
               close_last: bool = True) -> str:
    """Process every Parquet page file in ``pages_dir`` matching ``pattern``
    that has not been seen yet.

    ``work_dir`` holds the checkpoints, the intermediate entities, the
    rejected pages and the archive (``<work_dir>/archive``); rerunning with
    the same ``work_dir`` resumes where the last run stopped. Pass
    ``close_last=False`` while pages of the latest polls may still be missing:
    they are then audited by a later run.
    """
    entities, rejects = f"{work_dir}/entities", f"{work_dir}/rejects"
    archive = f"{work_dir}/archive"
    reader = spark.readStream.schema(PAGES_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = OpenGroups(reader.parquet(pages_dir), f"{work_dir}/open-polls", ["site", "record_type"], "poll_ts")
    polls.run(_audit_polls(entities, rejects), f"{work_dir}/checkpoints/audit", close_last)
    stream = spark.readStream.schema(ENTITY_SCHEMA).parquet(f"{entities}/b*")
    # The archive can be read even if nothing is ever emitted.
    nothing = spark.createDataFrame([], ARCHIVE_SCHEMA)
    nothing.write.mode("overwrite").partitionBy("site", "record_type").json(f"{archive}/batch=-1")
    sightings = stream.select("site", "record_type", "record_id", "poll_ts", "prev_poll_ts", "page_no", "pos", "part",
                              F.pmod(F.xxhash64("record_id"), F.lit(ID_BUCKETS)).alias("bucket"))
    chosen = sightings.groupBy("site", "record_type", "bucket").applyInPandasWithState(
        ttl_state_fn(window_ms), CHOSEN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    dedup = (chosen.writeStream.foreachBatch(_write_chosen(entities, archive))
             .option("checkpointLocation", f"{work_dir}/checkpoints/dedup").trigger(availableNow=True).start())
    dedup.awaitTermination()
    return archive


def read_ingested(spark: SparkSession, archive: str) -> DataFrame:
    """The archive written by :func:`run_ingest`."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive).select(*ARCHIVE_COLUMNS)


def run_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed API pages into a fresh archive and read it back."""
    archive = run_ingest(spark, stream_path(root, "api_pages"), scratch_dir(spark, "ingest"))
    return read_ingested(spark, archive)
