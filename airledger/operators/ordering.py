"""Skew-resistant ordering and window operations per key.

A window partitioned by key sends all of a hot key's rows to one task. These operators use a SLICE column
that splits a key's ordered rows into contiguous ranges (null for small keys, which are not split). They
process each slice independently, then correct the results at slice boundaries using a few rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from airledger.operators.skew import estimate_max_bucket_sizes
from airledger.session import get_shuffle_partitions
from airledger.sources.scratch import checkpoint_df

SLICE = "_slice"
# Maximum number of rows in a key's bucket for that bucket to be used as a slice.
MAX_SLICE_ROWS = 200_000

# Takes (previous row, current row) and returns whether the current row continues the same run.
ContinuationPredicate = Callable[[Column, Column], Column]
# Maps each output column of a run to its per-row expression and aggregate function.
AggregateSpecs = Mapping[str, tuple[Column, Callable[[str], Column]]]


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_columns)).alias("_row")
    )
    return selected.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by` (nulls sort first), using map-side aggregation."""
    return _pick_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by` (nulls sort first), using map-side aggregation."""
    return _pick_per_key(df, keys, order_by, F.min)


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _repartition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Break ties by source partition ID, which, unlike a row counter, is stable across retries.
    with_origin = df.withColumn("_origin", spark_partition_id())
    return with_origin.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
    ).drop("_origin")


def slice_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into slices of roughly equal size. Duplicate sort keys may span slices.

    Spark samples the range boundaries, so the result is checkpointed to keep the slices consistent
    across consumers and across retries after executor loss.
    """
    return checkpoint_df(
        _repartition_by_range(df, order_by).withColumn(
            SLICE, spark_partition_id().cast("bigint")
        )
    )


def with_single_slice(df: DataFrame) -> DataFrame:
    """Add a null slice for data without hot keys. The constant lets Catalyst prune all boundary handling."""
    return df.withColumn(SLICE, lit(None).cast("bigint"))


def slice_skewed_keys(
    df: DataFrame, key: str, order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Split hot keys into slices; every other key holds at most one task's share of the rows.

    `bucket` is a bigint that is non-decreasing along `order_by`, such as the hour. It is used as the slice
    unless any bucket is too large, as with a stuck clock; hot keys are then range-partitioned instead.
    """
    max_bucket_sizes = estimate_max_bucket_sizes(df, key, bucket)
    if not max_bucket_sizes:
        return with_single_slice(df)
    is_hot_key = col(key).isin(*max_bucket_sizes)
    if max(max_bucket_sizes.values()) <= MAX_SLICE_ROWS:
        return df.withColumn(SLICE, when(is_hot_key, bucket))
    hot_key_rows = slice_by_range(df.filter(is_hot_key), [key, *order_by])
    return hot_key_rows.unionByName(df.filter(~is_hot_key), allowMissingColumns=True)


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most `before` rows back and `after` rows ahead within a key.

    Rows whose frame crosses a slice boundary (`_cut_off`) are recomputed over the rows near any of
    the key's boundaries (`_context`), which contain their complete frames.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)

    def is_near_boundary(preceding: int, following: int) -> Column:
        at_start = lag(SLICE, preceding).over(slice_window).isNull()
        at_end = lead(SLICE, following).over(slice_window).isNull()
        return isnotnull(SLICE) & (at_start | at_end)

    context_size = before + after
    flags = {
        "_cut_off": is_near_boundary(before, after),
        "_context": is_near_boundary(context_size, context_size),
    }
    per_slice = df.withColumns(build_columns(slice_window) | flags)
    recomputed = per_slice.filter("_context").withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        per_slice.filter("NOT _cut_off")
        .unionByName(recomputed.filter("_cut_off"))
        .drop(*flags)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    counts: Column | None = None,
) -> DataFrame:
    """Number each key's rows from 1 in the given order. Rows where `counts` is false do not increment the number."""
    slice_keys = [*keys, SLICE]
    increment = (lit(True) if counts is None else counts).cast("bigint")
    offset_window = Window.partitionBy(*keys).orderBy(SLICE)
    slice_sizes = (
        df.filter(isnotnull(SLICE))
        .groupBy(*slice_keys)
        .agg(F.sum(increment).alias("_size"))
    )
    slice_offsets = slice_sizes.select(
        *slice_keys, (F.sum("_size").over(offset_window) - col("_size")).alias("_start")
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(name, F.sum(increment).over(running_window))
        .join(slice_offsets, slice_keys, "left")
        .withColumn(name, col(name) + coalesce("_start", lit(0)))
        .drop("_start")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number all rows consecutively from 1 in the given order, using a single shuffle.

    Each task sorts and numbers one range partition. Only the row counts, one per shuffle
    partition, are collected to the driver.
    """
    sorted_df = _repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint_df(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), name: row_index_in_partition()}
        )
    )
    slice_sizes = dict(indexed.groupBy(SLICE).count().collect())
    start_numbers = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    slice_start = expr(
        f"array({', '.join(f'{start}L' for start in start_numbers)})[{SLICE}]"
    )
    return indexed.withColumn(name, slice_start + col(name)).drop(SLICE)


def aggregate_runs(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    continues_run: ContinuationPredicate,
    aggregates: AggregateSpecs,
) -> DataFrame:
    """Aggregate each key's consecutive rows into maximal runs defined by `continues_run` (gaps and islands).

    Rows are ordered by `fields`, the first of which is the timestamp. Each run has its `first` and `last` row
    as structs of these fields, its count of distinct timestamps (`instants`) and the given aggregates. Runs
    are built within each slice, then those at slice boundaries are merged using the same logic.
    """
    single_row_runs = df.select(
        key,
        SLICE,
        struct(*fields).alias("first"),
        struct(*fields).alias("last"),
        lit(1).alias("instants"),
        lit(True).alias("_opens"),
        *(value.alias(name) for name, (value, _) in aggregates.items()),
    )
    slice_runs = _merge_partial_runs(
        single_row_runs, [key, SLICE], fields, continues_run, aggregates
    )
    at_boundary = isnotnull(SLICE) & (col("_opens") | col("_closes"))
    merged_runs = _merge_partial_runs(
        slice_runs.filter(at_boundary), [key], fields, continues_run, aggregates
    )
    output_columns = [key, "first", "last", "instants", *aggregates]
    return (
        slice_runs.filter(~at_boundary)
        .select(*output_columns)
        .unionByName(merged_runs.select(*output_columns))
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    scope: Sequence[str],
    fields: Sequence[str],
    continues_run: ContinuationPredicate,
    aggregates: AggregateSpecs,
) -> DataFrame:
    """Merge adjacent partial runs, grouped by `scope`. Only a run flagged `_opens` may extend the previous one.

    In the result, `_opens` and `_closes` flag the first and last run of each group.
    """
    time_col = fields[0]
    window = Window.partitionBy(*scope).orderBy(*fields)
    previous = lag("last").over(window)
    is_continuation = coalesce(
        col("_opens") & continues_run(previous, col("first")), lit(False)
    )
    flagged = partial_runs.select("*", "first.*").withColumns(
        {
            "_starts_run": (~is_continuation).cast("int"),
            "_opens": previous.isNull(),
            "_closes": lead(time_col).over(window).isNull(),
            "instants": col("instants")
            - (is_continuation & (previous[time_col] == col(time_col))).cast("int"),
        }
    )
    run_id = F.sum("_starts_run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        flagged.withColumn("_run", run_id)
        .groupBy(*scope, "_run")
        .agg(
            F.min("first").alias("first"),
            F.sum("instants").alias("instants"),
            *(F.max(name).alias(name) for name in ("last", "_opens", "_closes")),
            *(agg_fn(name).alias(name) for name, (_, agg_fn) in aggregates.items()),
        )
    )
