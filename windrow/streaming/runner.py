"""Write a stream's micro-batches to tables with exactly-once semantics.

Each table records the last batch ID in its commit metadata, which is published together with the
data. When Spark replays a batch after a restart, tables that already committed it skip it. The
tables also hold the stream's state, so late rows never have to be dropped and no state store grows
without bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from windrow.storage.files import temporarily_materialized, read_text
from windrow.storage.table import CommitMetadata, Table
from windrow.storage.upsert import COMPACT_EVERY, LayeredTable, Merge, upsert

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sink:
    """A target table that receives every micro-batch.

    Attributes:
        prepare: Transforms the batch into the rows to write.
        merge: Upserts those rows by key; if omitted, they are appended. A partitioned table
            rewrites the affected partitions. An unpartitioned table is written as a
            :class:`LayeredTable` and compacted every ``compact_every`` batches.
    """

    table: Table
    prepare: Transform | None = None
    merge: Merge | None = None
    compact_every: int = COMPACT_EVERY

    def take(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        """Write a batch idempotently, skipping it if the table has already committed it."""
        last_commit = self.table.version().notes
        if last_commit.get("stream", metadata["stream"]) != metadata["stream"]:
            raise RuntimeError(
                f"{self.table.path} belongs to a stream with another checkpoint"
            )
        if last_commit.get("batch_id", -1) >= metadata["batch_id"]:
            return
        df = self.prepare(batch_df) if self.prepare else batch_df
        if self._layered:
            self._layered.upsert(df, metadata)
        elif self.merge:
            upsert(self.table, df, self.merge, metadata)
        else:
            self.table.write(df, "append", metadata)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (self._layered or self.table).read()

    @property
    def _layered(self) -> LayeredTable | None:
        is_layered = self.merge and not self.table.partition_by
        return (
            LayeredTable(self.table, self.merge, self.compact_every)
            if is_layered
            else None
        )


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a ``read`` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    sinks: Sequence[Sink],
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
    prepare: Transform | None = None,
) -> RunningStream:
    """Start a query that applies ``prepare`` once per batch and writes to each sink in order.

    The result is read from the last sink. With a trigger ``interval`` such as ``"1 minute"``, the
    query keeps running. Without one, it stops after processing all available data, and the next run
    with the same ``output_dir`` resumes from the checkpoint.
    """
    checkpoint_dir = f"{output_dir}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = read_text(stream_df.sparkSession, f"{checkpoint_dir}/metadata")
        # Materialize a replayed batch even if all sinks skip it, so aggregations commit state.
        with temporarily_materialized(
            prepare(batch_df) if prepare else batch_df, "batch"
        ) as df:
            for sink in sinks:
                sink.take(df, {"stream": stream_id, "batch_id": batch_id})

    for sink in sinks:
        sink.table.recover()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return RunningStream(
        writer.foreachBatch(process_batch).trigger(**trigger).start(), sinks[-1].read
    )
