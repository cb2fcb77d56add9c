"""Shared streaming job infrastructure. Each job keeps its checkpoint and output table in one folder."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output table.

    `process` receives a micro-batch and its label. It must be idempotent, because Spark replays the last
    micro-batch on restart.
    """

    stream: DataFrame
    folder: str
    table: StoredTable
    process: Callable[[DataFrame, str], object]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as `processingTime="1 minute"`."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.exists():
            # No data has arrived yet. Process an empty batch to create the tables with their schemas.
            self.process(
                self.stream.sparkSession.createDataFrame([], self.stream.schema),
                "empty",
            )
        return self.table.read()


def upsert_aggregate(
    aggregate_df: DataFrame, key_columns: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that materializes a streaming aggregate in `<folder>/features` by upserting the changed groups.

    Spark's state store holds the running statistics. A replayed micro-batch is rewritten rather than skipped: the
    upsert is idempotent, and the state store commits only when the micro-batch is consumed.
    """
    table = StoredTable(aggregate_df.sparkSession, f"{folder}/features", key_columns)
    return StreamJob(
        aggregate_df, folder, table, lambda updates_df, _: table.upsert(updates_df)
    )
