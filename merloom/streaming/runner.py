"""Write a stream to an incremental store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from merloom import scratch
from merloom.sources.store import IncrementalStore

COMPACT_AFTER_COMMITS = 64


def follow(
    stream: DataFrame, store: IncrementalStore, interval: str | None = None
) -> StreamingQuery:
    """Start applying each micro-batch of ``stream`` to ``store``, and return the running query.

    The query triggers every ``interval``, such as "1 minute"; without one it processes all
    available data and stops. The checkpoint is saved inside the store. After a failure Spark
    replays the last batch, which the store skips if it was already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(store.spark):
            # Staging evaluates the stateful operators exactly once and moves downstream work out
            # of the stream's own session, where adaptive query execution is disabled.
            staged_df = scratch.stage(batch_df, store.spark)
            if not staged_df.isEmpty():
                store.update(staged_df, label=f"stream-{batch_id}")
        if len(store.live_commits()) > COMPACT_AFTER_COMMITS:
            store.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/_progress")
        .trigger(**trigger)
        .start()
    )
