"""Jobs that rebuild, incrementally update and test the medallion layers."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_millis,
)

from airledger.functions.instants import utc_date
from airledger.operators import changelog, envelopes, medallion, quality
from airledger.operators.quality import DECLARED_TESTS, DataTest
from airledger.plans.lake import (
    GOLD_SCHEMA,
    TAGGED_READING_SCHEMA,
    Lake,
    landing_to_bronze,
    get_high_water_mark,
)
from airledger.plans.parallel import run_in_parallel
from airledger.plans.replication import change_log
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.tables import (
    FOLD,
    REPLACE,
    Commit,
    Day,
    Table,
    TableError,
    replace_table,
    stage_by_date,
)


def publish_bronze(lake: Lake) -> None:
    """Overwrite bronze with the parsed landing relation. No-op if bronze is a view."""
    if lake.bronze:
        high_water_mark = lake.landed.last_commit_number()
        lake.bronze.replace(
            landing_to_bronze(lake.landing(high_water_mark)), str(high_water_mark)
        )


def rebuild_silver(lake: Lake, run_at: datetime | None = None) -> None:
    """Run a full refresh of silver from bronze."""
    bronze, high_water_mark = lake.bronze_rows()
    lake.silver.replace(medallion.silver(bronze, run_at), str(high_water_mark))


def rebuild_gold(lake: Lake, run_at: datetime | None = None) -> None:
    """Run a full refresh of gold from silver."""
    lake.gold.replace(
        medallion.gold(lake.silver.read(), run_at),
        str(get_high_water_mark(lake.silver)),
    )


def rebuild(lake: Lake, run_at: datetime | None = None) -> None:
    """Rebuild each layer from its upstream layer. If one fails, the downstream layers are left unchanged."""
    publish_bronze(lake)
    rebuild_silver(lake, run_at)
    rebuild_gold(lake, run_at)


def run_tests(lake: Lake, tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """Run data tests on the stored layers and write the report. Failures are reported, not raised."""
    return lake.test_report.replace(
        quality.build_failure_report(lake.layers(), tests)
    ).read()


def build(
    lake: Lake,
    tests: Sequence[DataTest] = DECLARED_TESTS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Rebuild and test all layers, and return the row, device, test and failed test counts per layer."""
    rebuild(lake, run_at)
    test_summary = (
        run_tests(lake, tests)
        .groupBy("layer")
        .agg(
            count("*").alias("tests"),
            count_if(col("failures") > 0).alias("failed_tests"),
        )
    )
    layer_stats = (
        df.agg(
            lit(layer).alias("layer"),
            lit(build_order).alias("build_order"),
            count("*").alias("row_count"),
            count_distinct("device_id").alias("devices"),
        )
        for build_order, (layer, df) in enumerate(lake.layers().items(), start=1)
    )
    test_counts = {
        name: coalesce(name, lit(0)).cast("int") for name in ("tests", "failed_tests")
    }
    return (
        reduce(DataFrame.union, layer_stats)
        .join(test_summary, "layer", "left")
        .withColumns(test_counts)
    )


class _Backlog(NamedTuple):
    """A layer's unprocessed source commits, and its high-water mark (`position`) after processing them."""

    commits: list[Commit]
    position: str
    needs_rebuild: bool


def _get_backlog(lake: Lake, source: Table, layer: Table) -> _Backlog:
    def get_landing_commit_number(commit: Commit) -> int:
        return commit.number if source is lake.landed else int(commit.token)

    high_water_mark = get_high_water_mark(layer)
    pending_commits = [
        commit
        for commit in source.commits()
        if get_landing_commit_number(commit) > (high_water_mark or 0)
    ]
    # A compaction (FOLD) commit adds no new rows, so skip it unless it holds the only copy of unprocessed rows.
    has_every_append = (
        source is lake.landed and source.commits_after(high_water_mark or 0) is not None
    )
    commits = [
        commit
        for commit in pending_commits
        if commit.mode != FOLD or not has_every_append
    ]
    needs_rebuild = high_water_mark is None or any(
        commit.mode in (REPLACE, FOLD) for commit in commits
    )
    return _Backlog(
        commits,
        str(max(map(get_landing_commit_number, commits), default=high_water_mark)),
        needs_rebuild,
    )


def _catch_up_bronze(lake: Lake) -> None:
    backlog = _get_backlog(lake, lake.landed, lake.bronze)
    if backlog.needs_rebuild:
        publish_bronze(lake)
    elif backlog.commits:
        lake.bronze.append(
            landing_to_bronze(lake.landed.read_commits(backlog.commits)),
            backlog.position,
        )


def _catch_up_silver(lake: Lake) -> None:
    source = lake.bronze or lake.landed
    backlog = _get_backlog(lake, source, lake.silver)
    if backlog.needs_rebuild:
        rebuild_silver(lake)
    elif backlog.commits:
        new_rows = source.read_commits(backlog.commits)
        lake.silver.append(
            medallion.silver(new_rows if lake.bronze else landing_to_bronze(new_rows)),
            backlog.position,
        )


def _catch_up_gold(lake: Lake) -> None:
    backlog = _get_backlog(lake, lake.silver, lake.gold)
    if backlog.needs_rebuild:
        rebuild_gold(lake)
    elif backlog.commits:
        new_rows = lake.silver.read_commits(backlog.commits)
        add_to_gold(
            lake.gold, new_rows, lake.silver.days(backlog.commits), backlog.position
        )


def add_to_gold(gold: Table, readings: DataFrame, days: set[Day], token: str) -> None:
    """Merge silver rows for `days` into the gold aggregates. No other partition is read or written."""
    gold.create().replace_days(
        medallion.merge_into_gold(gold.read_days(days), readings), token
    )


def catch_up(lake: Lake) -> None:
    """Incrementally load the records landed since the last run into bronze, silver and gold.

    The cost scales with the new records and the gold rows for their dates. A layer that does not exist
    yet, or whose source was overwritten since the last run, is rebuilt instead.
    """
    if lake.bronze:
        _catch_up_bronze(lake)
    _catch_up_silver(lake)
    _catch_up_gold(lake)


def apply_increments(lake: Lake, change_messages: DataFrame) -> None:
    """Land new change records one arrival date at a time, updating the layers after each date.

    Records that are already landed are skipped, so this is idempotent and safe to rerun after an interruption.
    """

    def stage_increments() -> Table:
        new_records = envelopes.filter_unlanded_records(
            envelopes.messages_to_records(change_messages),
            repartition_small_scan(lake.landing()),
        )
        return stage_by_date(new_records, utc_date(timestamp_millis("create_time_ms")))

    increments = run_in_parallel(
        {"layers": partial(catch_up, lake), "increments": stage_increments}
    )["increments"]
    for day in sorted(increments.days()):
        lake.landed.append(
            envelopes.records_to_landing(increments.read_days([day])),
            f"{day}-{uuid4().hex}",
        )
        catch_up(lake)


def rebuild_from_current_state(lake: Lake, run_at: datetime | None = None) -> DataFrame:
    """Build separate silver and gold tables that count each current reading once, and return the gold rows."""

    def validate_primary_key(df: DataFrame) -> None:
        tests = [
            DataTest("silver", "event_id", rule)
            for rule in (quality.UNIQUE, quality.NOT_NULL)
        ]
        failed_tests = (
            quality.build_failure_report({"silver": df}, tests)
            .filter("failures > 0")
            .collect()
        )
        if failed_tests:
            raise TableError(
                f"event_id does not identify the live readings: {failed_tests}"
            )

    current_readings = changelog.current_state(change_log(lake.landing())).filter(
        medallion.is_complete()
    )
    silver = Table(lake.spark, f"{lake.clean}/silver_current", TAGGED_READING_SCHEMA)
    silver.replace(
        medallion.with_date_and_severity(current_readings), check=validate_primary_key
    )
    gold = Table(lake.spark, f"{lake.analytics}/gold_current", GOLD_SCHEMA)
    return gold.replace(medallion.gold(silver.read(), run_at)).read()


def store_failing_rows(
    layers: Mapping[str, DataFrame],
    path: str,
    tests: Sequence[DataTest] = DECLARED_TESTS,
) -> dict[str, DataFrame]:
    """Write the full rows that fail each test to one table per layer under `path`, and return them."""

    def write_failing_rows(layer: str) -> DataFrame:
        failing_rows = quality.failing_rows(
            layers[layer], [test for test in tests if test.layer == layer]
        )
        return replace_table(failing_rows, f"{path}/{layer}")

    return run_in_parallel(
        {test.layer: partial(write_failing_rows, test.layer) for test in tests}
    )
