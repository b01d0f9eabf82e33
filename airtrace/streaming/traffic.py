"""The per-endpoint byte series computed continuously from a packet stream.

Two checkpointed queries. The first filters and attributes packets (a stream-static
join to the monitored endpoints) and sums the bytes of each endpoint and slot, to a
folder named by the batch id. The second reads those sums: ``applyInPandasWithState``
keyed by endpoint keeps only the last slot seen and gives one zero range for every gap,
cut into bounded chunks. It never sees packets, so a busy endpoint costs it no more
than a row a slot. The ranges are appended to a checkpointed Parquet sink.

Reading the series merges the ranges of the sink chunk by chunk: a slot whose packets
span two micro-batches, or a late packet landing in an earlier gap, just
adds a range, so every slot appears exactly once and bytes are
conserved whatever the batch split, across restarts. Empty slots become rows
only in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airtrace.plans.traffic import (SLOTS_PER_CHUNK, chunked_series, endpoint_attribution, epoch_slot,
                                    monitored_endpoints, packet_filter, slot_rows, stored_chunks)
from airtrace.session import scratch_dir
from airtrace.sources.tables import read_table, stream_path

SLOT_SCHEMA = "ip string, port int, slot long, bytes long"
PACKET_SCHEMA = ("ts timestamp, ether_type int, protocol int, src_ip string, src_port int, "
                 "dst_ip string, dst_port int, wire_len long")
RANGE_SCHEMA = "ip string, port int, lo long, hi long, bytes long"
STATE_SCHEMA = "last_slot long"


def gap_fill_fn(chunk: int = SLOTS_PER_CHUNK):
    """Per endpoint: the sums of present slots and zero ranges for gaps."""
    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ip, port = key
        rows = pd.concat(list(frames), ignore_index=True)
        sums = rows.groupby("slot", sort=True)["bytes"].sum()
        known = state.get[0] if state.exists else None
        lo, hi, val = [], [], []
        for slot, total in sums.items():
            slot = int(slot)
            if known is not None and slot > known + 1:
                # No range crosses the end of a chunk.
                starts = [known + 1, *range((known + 1) // chunk * chunk + chunk, slot, chunk)]
                lo += starts
                hi += [start - 1 for start in starts[1:]] + [slot - 1]
                val += [0] * len(starts)
            lo.append(slot)
            hi.append(slot)
            val.append(int(total))
            known = slot if known is None else max(known, slot)
        state.update((known,))
        yield pd.DataFrame({"ip": ip, "port": port, "lo": lo, "hi": hi, "bytes": val})
    return fn


def run_byte_stream(spark: SparkSession, packets_dir: str, agents: DataFrame, work_dir: str,
                    pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> str:
    """Process new packet files; returns the sink folder (``<work_dir>/series``)."""
    reader = spark.readStream.schema(PACKET_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    packets = reader.parquet(packets_dir)
    kept = endpoint_attribution(packet_filter(packets, monitored_endpoints(agents)))
    sums = f"{work_dir}/slots"

    def add_up(packets: DataFrame, batch_id: int) -> None:
        (packets.groupBy("ip", "port", "slot").agg(F.sum("wire_len").alias("bytes"))
         .write.mode("overwrite").parquet(f"{sums}/b{batch_id:010d}"))

    (kept.select("ip", "port", epoch_slot("ts").alias("slot"), "wire_len").writeStream.foreachBatch(add_up)
     .option("checkpointLocation", f"{work_dir}/checkpoints/slots").trigger(availableNow=True).start()
     .awaitTermination())
    slots = spark.readStream.schema(SLOT_SCHEMA).parquet(f"{sums}/b*")
    ranges = slots.groupBy("ip", "port").applyInPandasWithState(
        gap_fill_fn(), RANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    sink = f"{work_dir}/series"
    query = (ranges.writeStream.format("parquet")
             .option("checkpointLocation", f"{work_dir}/checkpoints/series")
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return sink


def read_byte_stream(spark: SparkSession, sink: str) -> DataFrame:
    """The series so far: one row per endpoint and slot."""
    return slot_rows(stored_chunks(chunked_series(spark.read.schema(RANGE_SCHEMA).parquet(sink))))


def run_stream_byte_series(spark: SparkSession, root: str) -> DataFrame:
    """Stream the packet table into a fresh series sink and read the series back."""
    sink = run_byte_stream(spark, stream_path(root, "packets"), read_table(spark, root, "agents"),
                           scratch_dir(spark, "byte-stream"))
    return read_byte_stream(spark, sink)
