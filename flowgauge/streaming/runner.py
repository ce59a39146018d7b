"""Write a stream to a store, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowgauge.sources.store import Batch, Snapshot, Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callbacks that process it.

    After a restart, Spark uses the checkpoint in the store directory to replay an unfinished
    micro-batch with the same batch ID. The store uses that ID to skip batches already committed.

    Attributes:
        step: processes one micro-batch and writes its results.
        result: returns the job's output from a snapshot.
        seed: writes the initial state before the stream starts.
    """

    feed: DataFrame
    step: Callable[[Batch, DataFrame], object]
    result: Callable[[Snapshot], DataFrame]
    seed: Callable[[Batch], object] | None = None

    def start(self, store_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes
        all available data and stops.
        """
        store = Store(self.feed.sparkSession, store_dir)
        if self.seed:
            store.apply_once("seed", self.seed)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not store.apply_once(
                f"batch-{batch_id}", lambda batch: self.step(batch, batch_df)
            ):
                # Consume the skipped batch, or Spark will not rebuild a stateful query's state.
                batch_df.write.format("noop").mode("append").save()

        return (
            self.feed.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store_dir}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, store_dir: str) -> DataFrame:
        """Process all available data, stop the query and return the output."""
        query = self.start(store_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result(Store(self.feed.sparkSession, store_dir).current())
