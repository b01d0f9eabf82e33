"""Holding back groups of a stream until all their rows have landed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.operators.ordered import null_safe_join


class OpenGroups:
    """Hands each group of a stream on whole, however its rows are split into files.

    Groups of one owner (``keys``) follow each other by ``order``: a group is
    closed once a later one of its owner has landed. Rows of open groups wait in
    ``folder``, in a subfolder for each micro-batch, so a retried batch starts from
    the same rows.
    """

    def __init__(self, stream: DataFrame, folder: str, keys: list[str], order: str):
        self.stream, self.folder, self.keys, self.order = stream, folder, keys, order

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/b{batch_id:010d}"

    def _held(self, batch_id: int) -> DataFrame:
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(self._path(batch_id))

    def _closed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id:
            batch = batch.unionByName(self._held(batch_id - 1))
        latest = batch.groupBy(*self.keys).agg(F.max(self.order).alias("__latest"))
        marked = null_safe_join(batch, latest, self.keys, "left").withColumn(
            "__open", F.coalesce(F.col(self.order) == F.col("__latest"), F.lit(False)))
        marked.where("__open").select(*batch.columns).write.mode("overwrite").parquet(self._path(batch_id))
        return marked.where("NOT __open").select(*batch.columns)

    def run(self, handle: Callable[[DataFrame, str], None], checkpoint: str, close_last: bool = True) -> None:
        """Process all new files; ``handle`` gets whole groups and a name for their output.

        At the end the groups still open are handed on too, unless ``close_last``
        is false: then they wait for the next run, which may bring more of their rows.
        That run hands them on even if it finds no new files.
        """
        def batch(rows: DataFrame, batch_id: int) -> None:
            handle(self._closed(rows, batch_id), f"b{batch_id:010d}")

        (self.stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        spark = self.stream.sparkSession
        done = [int(path.rsplit("/", 1)[1]) for path in spark.read.text(f"{checkpoint}/commits").inputFiles()]
        # Once handed on, the folder is empty, and the output written then must stay.
        if close_last and done and not self._held(max(done)).isEmpty():
            handle(self._held(max(done)), f"b{max(done):010d}-last")
            empty = spark.createDataFrame([], self.stream.schema)
            empty.write.mode("overwrite").parquet(self._path(max(done)))
