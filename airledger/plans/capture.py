"""CDC jobs that publish the operational table's snapshots and changes to the table-backed change topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.functions.instants import epoch_micros
from airledger.operators import capture
from airledger.operators.envelopes import INSERT, SNAPSHOT
from airledger.sources.scratch import checkpoint_df
from airledger.sources.tables import APPEND, Table

# As with any keyed topic, changing this reassigns keys to other partitions and breaks per-key ordering.
TOPIC_PARTITIONS = 6


def change_topic(spark: SparkSession, path: str) -> Table:
    """Get or create the table backing the change topic. Streaming jobs can read its directory with a `FileSource`."""
    return Table(spark, path, schemas.CHANGE_MESSAGES).create()


def _publish(
    changes: DataFrame,
    topic: Table,
    captured_at: datetime,
    num_partitions: int,
    token: str,
) -> DataFrame:
    topic.append(
        capture.build_change_records(
            changes, topic.read(), captured_at, num_partitions
        ),
        token,
    )
    return topic.written(token)


def publish_snapshot(
    readings: DataFrame,
    topic: Table,
    captured_at: datetime,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish every row as a snapshot record and return the records. Idempotent per `captured_at`."""
    token = f"snapshot-{epoch_micros(captured_at)}"
    return _publish(
        capture.build_insert_changes(readings, SNAPSHOT),
        topic,
        captured_at,
        num_partitions,
        token,
    )


def publish_differences(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    topic: Table,
    captured_at: datetime,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish and return the row changes between two snapshots. Idempotent per `captured_at`."""
    changes = checkpoint_df(capture.diff_snapshots(old_snapshot, new_snapshot))
    _publish(
        changes,
        topic,
        captured_at,
        num_partitions,
        f"differences-{epoch_micros(captured_at)}",
    )
    return changes


def publish_inserts(
    readings: Table, topic: Table, num_partitions: int = TOPIC_PARTITIONS
) -> None:
    """Publish insert records for rows appended to the operational table since the last call.

    If retention has removed some of those commits, fall back to rows whose ids are not yet in the topic.
    """
    prefix = "inserts-"
    tokens = [
        commit.token for commit in topic.commits() if commit.token.startswith(prefix)
    ]
    last_published = int(tokens[-1].removeprefix(prefix)) if tokens else 0
    pending_commits = readings.commits_after(last_published)
    if pending_commits is None:
        pending_commits, published_ids = (
            readings.live_commits(),
            capture.parse_published_records(topic.read()).select("id").distinct(),
        )
        new_rows = readings.read_commits(pending_commits).join(
            published_ids, "id", "left_anti"
        )
    elif append_commits := [
        commit
        for commit in pending_commits
        if commit.mode == APPEND or commit.number == 1
    ]:
        new_rows = readings.read_commits(append_commits)
    else:
        return
    _publish(
        capture.build_insert_changes(new_rows, INSERT),
        topic,
        datetime.now(UTC),
        num_partitions,
        f"{prefix}{pending_commits[-1].number}",
    )
