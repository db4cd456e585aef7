"""Migration timestamps used as default query parameters."""

from datetime import UTC, datetime

TABLE_START_TIME = datetime(2025, 12, 19, tzinfo=UTC)
PRIOR_DUMP_TIME = datetime(2025, 12, 30, tzinfo=UTC)
DUMP_TIME = datetime(2026, 1, 6, tzinfo=UTC)

LANDED_UNTIL = datetime(2026, 1, 3, 15, tzinfo=UTC)
CHANGE_TOPIC_START_TIME = datetime(2026, 1, 3, 9, tzinfo=UTC)

RESTORE_SINCE = datetime(2025, 12, 31, 12, tzinfo=UTC)
RESTORE_UNTIL = datetime(2026, 1, 1, 12, tzinfo=UTC)
SYNC_RAN_SINCE = datetime(2025, 12, 31, tzinfo=UTC)
SYNC_RAN_UNTIL = datetime(2026, 1, 3, 12, tzinfo=UTC)
SYNC_WATERMARKS = (
    datetime(2025, 12, 25, tzinfo=UTC),
    datetime(2025, 12, 30, tzinfo=UTC),
    LANDED_UNTIL,
)

BACKTEST_FROM = datetime(2026, 1, 2, tzinfo=UTC)
