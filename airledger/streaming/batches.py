"""Exactly-once micro-batch processing."""

from collections.abc import Callable, Iterator, Sequence
from time import monotonic, sleep

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.sources.scratch import cached
from airledger.sources.topics import Batching


def start_batch_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    restart: str,
    batch_config: Batching,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its idempotency token.

    On recovery, Spark replays the unfinished batch with the same token, so tables that already committed
    it skip the write. The token includes the query ID, so batches from a new checkpoint location
    (`restart`) are not mistaken for replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(restart)
    )
    return writer.trigger(**batch_config.trigger).start()


def start_deduplicated_stream(
    stream_df: DataFrame,
    dedup_keys: Sequence[str],
    handler: Callable[[DataFrame, str], None],
    restart: str,
    batch_config: Batching,
) -> StreamingQuery:
    """Like `start_batch_stream`, but deduplicate on `dedup_keys`, if any, keeping the first row per key."""
    if not dedup_keys:
        return start_batch_stream(stream_df, handler, restart, batch_config)

    def materialize_and_process(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            # Every partition must be read for the state store to advance, even when a replayed batch writes nothing.
            if batch_df.count():
                handler(batch_df, token)

    return start_batch_stream(
        stream_df.dropDuplicates(list(dedup_keys)),
        materialize_and_process,
        restart,
        batch_config,
    )


def iter_triggers(batch_config: Batching) -> Iterator[None]:
    """Yield triggers for a job that processes whole backlogs: one per interval indefinitely, or just one if none is set."""
    while True:
        start_time = monotonic()
        yield
        if not batch_config.interval:
            return
        sleep(
            max(
                0.0,
                start_time
                + pd.Timedelta(batch_config.interval).total_seconds()
                - monotonic(),
            )
        )
