"""Append-only streaming jobs that emit each result once, when later data can no longer change it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros

from airledger.functions.instants import to_micros
from airledger.sources.tables import APPEND, Table
from airledger.sources.topics import Batching
from airledger.streaming.batches import iter_triggers, start_deduplicated_stream

# Checks whether the job's watermark is more than the given duration past a timestamp column.
ExpiryPredicate = Callable[[str, timedelta], Column]
_FINAL = "final"


class WriteOnceJob(ABC):
    """Buffers micro-batches in a pending table and moves finalized results to `table` after each backlog.

    Nothing is published mid-backlog, so read order and batch boundaries do not matter. The job computes its own
    watermark: the latest arrival time minus `allowed_lateness`, which is how far records in a later backlog may lag.
    Records behind the watermark are not dropped, but are combined only with rows that are still pending.
    """

    arrival_column = "created_at"

    def __init__(self, table: Table, pending_table: Table, allowed_lateness: timedelta):
        self.table = table.create()
        self._pending = pending_table.create()
        self._slack = allowed_lateness

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Append a deduplicated micro-batch to the pending table. Idempotent per token."""
        self._pending.append(batch_df, token)

    @abstractmethod
    def _settle(
        self, pending_df: DataFrame, is_expired: ExpiryPredicate
    ) -> tuple[DataFrame, DataFrame]:
        """Return the finalized results and the rows that remain pending."""

    def _follow(
        self,
        stream_df: DataFrame,
        dedup_keys: Sequence[str],
        checkpoint_path: str,
        batch_config: Batching,
        final: bool,
    ) -> None:
        """Process the backlog and publish on each trigger. `final` marks the end of the input and finalizes all results."""
        if final and batch_config.interval:
            raise ValueError(
                "a topic that has ended is read once, so it takes no interval"
            )
        for was_final in (False, True):
            # Complete any publish that was interrupted between its two writes before the pending rows change.
            if self.table.has(self._token(was_final)):
                self._publish(was_final)
        for _ in iter_triggers(batch_config):
            start_deduplicated_stream(
                stream_df, dedup_keys, self.apply, checkpoint_path, Batching()
            ).awaitTermination()
            commits = self._pending.commits()
            if commits and (
                commits[-1].mode == APPEND
                or (final and not commits[-1].token.endswith(_FINAL))
            ):
                self._publish(final)

    def _token(self, final: bool) -> str:
        return f"{self._pending.last_commit_number()}-{_FINAL if final else 'settled'}"

    def _publish(self, final: bool) -> None:
        pending_df = self._pending.read()
        token = self._token(final)
        max_arrival_micros = (
            None
            if final
            else pending_df.agg(unix_micros(F.max(self.arrival_column))).first()[0]
        )

        def is_expired(column: str, duration: timedelta) -> Column:
            if max_arrival_micros is None:
                return lit(final)
            return coalesce(
                unix_micros(column)
                < max_arrival_micros - to_micros(self._slack + duration),
                lit(True),
            )

        finalized_df, remaining_df = self._settle(pending_df, is_expired)
        self.table.append(finalized_df, token)
        self._pending.replace(remaining_df, token)
