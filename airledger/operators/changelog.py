"""Derive current state, version history and data quality checks from a CDC changelog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from airledger.functions.instants import (
    HOUR,
    epoch_micros,
    floor_div,
    millis_to_timestamp,
    period_start,
)
from airledger.functions.json_fields import with_parsed_json
from airledger.operators import envelopes
from airledger.operators.envelopes import DELETE, INSERT, SNAPSHOT, UPDATE, is_delete
from airledger.operators.messages import first_violated_constraint
from airledger.operators.ordering import (
    SLICE,
    last_per_key,
    with_row_number,
    slice_skewed_keys,
    with_single_slice,
    with_bounded_window_columns,
)
from airledger.operators.skew import broadcast_if_small, has_skewed_key
from airledger.schemas import DELIVERY_KEY, LOG_ORDER, READING_FIELDS, TEMPERATURE_TYPE
from airledger.sources.scratch import checkpoint_df

# Slice width in offsets, which caps the distinct records a slice holds from each topic partition.
OFFSETS_PER_SLICE = 2**14


def _offset_slice() -> Column:
    return coalesce(floor_div(col("kafka_offset"), OFFSETS_PER_SLICE), lit(0))


def list_differing_fields(
    left: str, right: str, labels: tuple[str, ...] = READING_FIELDS
) -> Column:
    """Return comma-separated labels of the fields that differ between two readings, using null-safe equality."""
    label_exprs = (
        f"if({left}.{field} <=> {right}.{field}, NULL, '{label}')"
        for field, label in zip(READING_FIELDS, labels)
    )
    return expr(f"concat_ws(',', {', '.join(label_exprs)})")


def deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate records and count how many times each was delivered."""
    return records.groupBy(*records.columns).agg(count("*").alias("deliveries"))


def id_bucket(column: str, bits: int = 24) -> Column:
    """Return an id's range bucket. Ids increase over time, so new changes fall into few buckets."""
    return shiftright(column, bits)


def last_changes(changes: DataFrame, key: str = "event_id") -> DataFrame:
    """Return the latest change for each reading in log order, including deletes."""
    return last_per_key(changes, [key], LOG_ORDER)


def current_state(changes: DataFrame) -> DataFrame:
    """Return the current row for each reading that is not deleted."""
    return last_changes(changes.drop("create_time_ms")).filter(~is_delete())


def created_before(cutoff: datetime) -> Column:
    """Return a predicate for records or changes that reached their topic before the cutoff."""
    return col("create_time_ms") <= (epoch_micros(cutoff) - 1) // 1000


def to_upserts(changes: DataFrame) -> DataFrame:
    """Convert changes to upsert rows. Deletes become tombstones so that older changes cannot restore the row."""
    fields = (when(~is_delete(), col(name)).alias(name) for name in READING_FIELDS)
    return changes.select(
        "event_id", is_delete().alias("is_deleted"), *fields, *DELIVERY_KEY
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Cast changes to the operational table's types and add a rejection `reason` for constraint violations."""
    typed = changes.withColumns(
        {
            "sent_temperature": col("temperature"),
            "temperature": col("temperature").try_cast(TEMPERATURE_TYPE),
        }
    )
    return typed.withColumn(
        "reason",
        when(~is_delete(), first_violated_constraint(isnotnull("sent_temperature"))),
    )


def _deduplicate_and_slice_changes(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Deduplicate `changes`, which were parsed from `records`, and slice them for per-reading window operations.

    Usually each reading has few changes, so a single shuffle both drops redeliveries and co-locates
    them. With skewed keys, duplicates are reduced before the shuffle and the hot keys are sliced.
    """
    if has_skewed_key(
        records, lambda df: envelopes.with_reading_id(df).select("event_id")
    ):
        return slice_skewed_keys(
            checkpoint_df(changes.distinct()), "event_id", LOG_ORDER, _offset_slice()
        )
    return with_single_slice(changes.repartition("event_id").distinct())


def history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each reading, with each version valid until the reading's next change."""
    changelog = _deduplicate_and_slice_changes(envelopes.changes(records), records)
    versions = with_row_number(
        changelog, ["event_id"], LOG_ORDER, "version", counts=~is_delete()
    )
    with_next_change = with_bounded_window_columns(
        versions,
        ["event_id"],
        LOG_ORDER,
        lambda window: {"next": lead(struct("create_time_ms")).over(window)},
        after=1,
    )
    return with_next_change.filter(~is_delete()).select(
        "event_id",
        col("version").cast("int"),
        *READING_FIELDS,
        millis_to_timestamp("create_time_ms").alias("valid_from"),
        millis_to_timestamp("next.create_time_ms").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def _with_previous_value(
    changelog: DataFrame, keys: list[str], column: str
) -> DataFrame:
    """Add the `previous` value of a column per key in log order. Rows must already be deduplicated and sliced."""
    return with_bounded_window_columns(
        changelog,
        keys,
        LOG_ORDER,
        lambda window: {"previous": F.lag(column).over(window)},
        before=1,
    )


def field_changes(records: DataFrame) -> DataFrame:
    """List the fields each change modified by comparing it with the reading's previous change."""
    image = struct("op_type", *READING_FIELDS).alias("image")
    images = envelopes.changes(records).select(
        *DELIVERY_KEY, "event_id", "create_time_ms", image
    )
    labels = (*READING_FIELDS[:-1], "timestamp")
    return (
        _with_previous_value(
            _deduplicate_and_slice_changes(images, records), ["event_id"], "image"
        )
        .filter(
            isnotnull("previous")
            & ~is_delete("previous.op_type")
            & ~is_delete("image.op_type")
        )
        .select(
            *DELIVERY_KEY,
            "event_id",
            millis_to_timestamp("create_time_ms").alias("changed_at"),
            list_differing_fields("previous", "image", labels).alias("changed_fields"),
            col("previous.aqi").alias("old_aqi"),
            col("image.aqi").alias("new_aqi"),
            col("previous.temperature").alias("old_temperature"),
            col("image.temperature").alias("new_temperature"),
        )
        .filter(col("changed_fields") != "")
    )


def sequence_problems(records: DataFrame) -> DataFrame:
    """Find invalid operation sequences per reading. Unknown ops are reported but never count as the previous op."""
    op = col("op_type")
    previous_op = col("previous")
    is_known = coalesce(op.isin(SNAPSHOT, INSERT, UPDATE, DELETE), lit(False))
    ops = (
        envelopes.with_reading_id(records)
        .filter(isnotnull("event_id"))
        .select(*DELIVERY_KEY, "event_id", "op_type")
    )
    # Unknown ops get their own window partition, which keeps them out of the reading's sequence of known ops.
    sequences = _deduplicate_and_slice_changes(ops, records).withColumn(
        "is_known", is_known
    )
    requires_existing_row = op.isin(UPDATE, DELETE)
    problem = (
        when(~is_known, "unknown_op")
        .when(requires_existing_row & previous_op.isNull(), "missing_insert")
        .when(requires_existing_row & (previous_op == DELETE), "after_delete")
        .when(~requires_existing_row & (previous_op != DELETE), "double_insert")
    )
    return (
        _with_previous_value(sequences, ["event_id", "is_known"], "op_type")
        .select(
            *DELIVERY_KEY,
            "event_id",
            "op_type",
            when(is_known, previous_op).alias("previous_op"),
            problem.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each partition."""
    offsets = records.select(
        *DELIVERY_KEY, struct("kafka_offset", "create_time_ms").alias("record")
    )
    offset = col("kafka_offset")
    previous_offset = col("previous.kafka_offset")
    return (
        _with_previous_value(
            offsets.distinct().withColumn(SLICE, _offset_slice()),
            ["kafka_partition"],
            "record",
        )
        .filter(offset - 1 > previous_offset)
        .select(
            "kafka_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - 1 - previous_offset).alias("missing_records"),
            millis_to_timestamp("previous.create_time_ms").alias("created_before"),
            millis_to_timestamp("record.create_time_ms").alias("created_after"),
        )
    )


def compute_landing_lag(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Compute the landing table's high-water mark and backlog of pending topic records per partition.

    Pending records below the last landed offset count as `skipped`; re-ingesting them backfills a gap.
    """
    created_at = millis_to_timestamp("create_time_ms")
    high_water_marks = broadcast_if_small(
        envelopes.landing_to_records(landing)
        .groupBy("kafka_partition")
        .agg(
            F.max("kafka_offset").alias("last_landed_offset"),
            F.max(created_at).alias("last_landed_at"),
        )
    )
    pending = envelopes.filter_unlanded_records(
        records.select(*DELIVERY_KEY, "create_time_ms").distinct(), landing
    )
    return (
        pending.join(high_water_marks, "kafka_partition", "left")
        .unionByName(high_water_marks, allowMissingColumns=True)
        .groupBy(*high_water_marks.columns)
        .agg(
            count("kafka_offset").alias("waiting"),
            count_if(col("kafka_offset") < col("last_landed_offset")).alias("skipped"),
            F.min(created_at).alias("waiting_since"),
        )
    )


def compact_records(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Deduplicate records and drop those before the cutoff that are superseded by a later change to their reading."""
    changelog = checkpoint_df(envelopes.with_reading_id(records))
    is_before_cutoff = created_before(cutoff)
    has_id = isnotnull("event_id")
    retained_old_records = last_changes(changelog.filter(has_id)).filter(
        is_before_cutoff
    )
    return (
        changelog.filter(~is_before_cutoff | ~has_id)
        .distinct()
        .unionByName(retained_old_records)
    )


def compute_hourly_throughput(records: DataFrame) -> DataFrame:
    """Compute volume, op counts and transport lag per partition and hour. Redeliveries only affect `deliveries`."""
    parsed = with_parsed_json(
        records, "record_content", "struct<op: string, ts_ms: bigint>"
    )
    # Subtract as decimal because an extreme connector timestamp could overflow bigint.
    lag = col("create_time_ms").cast("decimal(20,0)") - col("document.ts_ms")
    hour = period_start(millis_to_timestamp("create_time_ms"), HOUR)
    op_codes = {
        "snapshots": SNAPSHOT,
        "inserts": INSERT,
        "updates": UPDATE,
        "deletes": DELETE,
    }
    op = col("op")
    return (
        deliveries(
            parsed.select(
                *DELIVERY_KEY, hour.alias("hour_start"), "document.op", lag.alias("lag")
            )
        )
        .groupBy("kafka_partition", "hour_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("records"),
            *(count_if(op == code).alias(name) for name, code in op_codes.items()),
            count_if(op.isNull() | ~op.isin(*op_codes.values())).alias("others"),
            avg(col("lag").cast("double")).alias("avg_lag_ms"),
            F.max("lag").try_cast("bigint").alias("max_lag_ms"),
        )
    )
