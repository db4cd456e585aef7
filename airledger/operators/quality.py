"""Data quality tests for the medallion layers and schema drift detection for JSON records."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    create_map,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from airledger.functions.instants import millis_to_timestamp
from airledger.functions.json_fields import with_json_variant
from airledger.functions.severity import AQI_SEVERITIES
from airledger.operators.skew import salted_join

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
TEST_KEY = ("layer", "column_name", "rule")


@dataclass(frozen=True)
class DataTest:
    """A data quality rule for one column of a layer. Nulls fail only the `not_null` rule."""

    layer: str
    column_name: str
    rule: str
    values: Sequence = ()

    def __post_init__(self):
        if self.rule not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(
                f"unknown rule {self.rule!r} for {self.layer}.{self.column_name}"
            )

    def name_columns(self) -> list[Column]:
        """Return the test's layer, column name and rule as literal columns."""
        return [lit(getattr(self, name)).alias(name) for name in TEST_KEY]


DECLARED_TESTS = (
    DataTest("bronze", "event_id", NOT_NULL),
    DataTest("bronze", "device_id", NOT_NULL),
    DataTest("silver", "event_id", UNIQUE),
    DataTest("silver", "event_id", NOT_NULL),
    DataTest("silver", "device_id", NOT_NULL),
    DataTest("silver", "event_timestamp", NOT_NULL),
    DataTest("silver", "aqi_severity", ACCEPTED_VALUES, AQI_SEVERITIES),
    DataTest("gold", "device_id", NOT_NULL),
    DataTest("gold", "event_date", NOT_NULL),
    DataTest("gold", "total_readings", NOT_NULL),
)

# Expected JSON type of each field path in device messages and CDC envelopes.
MESSAGE_TYPES = {
    "device_id": "string",
    "latitude": "number",
    "longitude": "number",
    "aqi": "number",
    "temperature": "number",
    "timestamp": "string",
}
ENVELOPE_TYPES = {
    "before": "object",
    "after": "object",
    "op": "string",
    "ts_ms": "number",
} | {
    f"{image}.{name}": json_type
    for image in ("before", "after")
    for name, json_type in ({"id": "number"} | MESSAGE_TYPES).items()
}


def _violates_row_level_test(test: DataTest) -> Column:
    """Return a predicate matching rows that fail a row-level test (`not_null` or `accepted_values`)."""
    column = col(test.column_name)
    return (
        column.isNull()
        if test.rule == NOT_NULL
        else column.isNotNull() & ~column.isin(*test.values)
    )


def _find_invalid_values(df: DataFrame, test: DataTest) -> DataFrame:
    """Return the distinct non-null values that fail a `unique` or `accepted_values` test."""
    column = col(test.column_name)
    values = df.select(column).filter(column.isNotNull())
    if test.rule == UNIQUE:
        return (
            values.groupBy(column)
            .agg(count("*").alias("_copies"))
            .filter("_copies > 1")
            .select(column)
        )
    return values.filter(_violates_row_level_test(test)).distinct()


def build_failure_report(
    layers: Mapping[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per test with its status and its count of null rows or distinct invalid values.

    All `not_null` tests on a layer share one scan.
    """
    failure_counts = [
        _find_invalid_values(layers[test.layer], test).agg(
            *test.name_columns(), count("*").alias("failures")
        )
        for test in tests
        if test.rule != NOT_NULL
    ]
    null_tests = [test for test in tests if test.rule == NOT_NULL]
    for layer in dict.fromkeys(test.layer for test in null_tests):
        outcomes = [
            struct(
                *test.name_columns(),
                count_if(isnull(test.column_name)).alias("failures"),
            )
            for test in null_tests
            if test.layer == layer
        ]
        failure_counts.append(
            layers[layer]
            .agg(array(*outcomes).alias("outcomes"))
            .select(inline("outcomes"))
        )
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, failure_counts).withColumn("status", status)


def failing_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each failing row once per failed test, prefixed with the test's key columns.

    All tests except `unique` share one scan.
    """
    failure_dfs = [
        salted_join(
            df, _find_invalid_values(df, test), test.column_name, spark_partition_id()
        ).select(*test.name_columns(), *df.columns)
        for test in tests
        if test.rule == UNIQUE
    ]
    if row_tests := [test for test in tests if test.rule != UNIQUE]:
        failed_tests = array(
            *(
                when(_violates_row_level_test(test), struct(*test.name_columns()))
                for test in row_tests
            )
        )
        invalid_rows = df.filter(
            reduce(operator.or_, map(_violates_row_level_test, row_tests))
        )
        failure_dfs.append(
            invalid_rows.select(inline(array_compact(failed_tests)), *df.columns)
        )
    return reduce(DataFrame.union, failure_dfs)


def _extract_field_types(path: str, prefix: str) -> Column:
    """Return the prefixed name and JSON type of each field in the object at `path` in the `document` variant.

    The type is null for a JSON null.
    """
    json_type = (
        "CASE substring_index(schema_of_variant(field.value), '<', 1) WHEN 'STRING' THEN 'string' "
        "WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN NULL "
        "ELSE 'number' END"
    )
    entries = (
        f"map_entries(try_variant_get(document, '{path}', 'map<string, variant>'))"
    )
    field_types = f"transform({entries}, field -> struct('{prefix}' || field.key AS path, {json_type} AS json_type))"
    return expr(f"coalesce({field_types}, array())")


def detect_schema_drift(
    records: DataFrame, expected_types: Mapping[str, str] = ENVELOPE_TYPES
) -> DataFrame:
    """Compare field paths and JSON types, including those in any before/after images, with the expected schema.

    Records are grouped by schema first, so fields are extracted from only one record per schema.
    """
    created_at = millis_to_timestamp("create_time_ms")
    schema_groups = (
        with_json_variant(records, "record_content")
        .groupBy(schema_of_variant("document"))
        .agg(
            any_value("document").alias("document"),
            count("*").alias("records"),
            F.min(created_at).alias("first_seen"),
            F.max(created_at).alias("last_seen"),
        )
    )
    fields = concat(
        _extract_field_types("$", ""),
        _extract_field_types("$.before", "before."),
        _extract_field_types("$.after", "after."),
    )
    types_by_path = create_map(
        *(lit(item) for entry in expected_types.items() for item in entry)
    )
    expected_type = try_element_at(types_by_path, col("path"))
    status = (
        when(expected_type.isNull(), "new_field")
        .when(expected_type == col("json_type"), "expected")
        .otherwise("type_changed")
    )
    return (
        schema_groups.select(
            "records", "first_seen", "last_seen", inline(array_distinct(fields))
        )
        .filter(isnotnull("json_type"))
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def detect_message_drift(messages: DataFrame) -> DataFrame:
    """Detect schema drift in device messages. Fields reported as new are silently dropped by ingestion."""
    records = messages.selectExpr(
        "unix_millis(created_at) AS create_time_ms", "message_value AS record_content"
    )
    return detect_schema_drift(records, MESSAGE_TYPES)
