"""Helpers for building small test inputs."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.functions.instants import epoch_micros
from airledger.sources.inputs import input_path


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = utc("2026-01-03 12:00")


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def add_parquet_file(directory: Path | str, rows: list[tuple], schema: str) -> str:
    """Append a Parquet part file to a directory, simulating new messages on a topic."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    part_index = len(list(Path(directory).iterdir()))
    pq.write_table(
        make_arrow_table(rows, schema),
        Path(directory) / f"part-{part_index:03d}.parquet",
    )
    return str(directory)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], files: int = 1) -> str:
    for name, rows in tables.items():
        for part_index in range(files):
            add_parquet_file(
                input_path(data_dir, name),
                rows[part_index::files],
                schemas.INPUT_TABLES[name],
            )
    return str(data_dir)


def reading(
    id,
    device="a",
    time=NOON,
    aqi=40,
    temperature="20.00",
    latitude=10.0,
    longitude=20.0,
) -> tuple:
    """Build a sensor reading row for the operational table."""
    return (
        id,
        device,
        latitude,
        longitude,
        aqi,
        temperature and Decimal(temperature),
        time,
    )


def make_readings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.SENSOR_READINGS)


def payload(**overrides) -> dict:
    """Build a valid device message payload, then apply any field overrides."""
    defaults = {
        "device_id": "a",
        "latitude": 10.0,
        "longitude": 20.0,
        "aqi": 40,
        "temperature": 20.0,
    }
    return defaults | {"timestamp": NOON.isoformat()} | overrides


def make_telemetry_message(
    offset: int,
    value: dict | str | None,
    created_at: datetime = NOON,
    partition: int = 0,
) -> tuple:
    """Build a row for the device telemetry topic."""
    return (
        offset,
        partition,
        "key",
        json.dumps(value) if isinstance(value, dict) else value,
        created_at,
    )


def envelope(
    op: str | None, after: dict | None = None, before: dict | None = None
) -> str:
    return json.dumps(
        {
            "before": before,
            "after": after,
            "op": op,
            "ts_ms": epoch_micros(NOON) // 1000,
        }
    )


def landed(
    offset: int, content: str | None, created_at: datetime = NOON, partition: int = 0
) -> tuple:
    """Build a row for the landing table."""
    metadata = {
        "topic": schemas.READINGS_TOPIC,
        "partition": partition,
        "offset": offset,
    }
    return (
        json.dumps(metadata | {"CreateTime": epoch_micros(created_at) // 1000}),
        content,
    )


def make_change_message(
    offset: int, content: str | None, created_at: datetime = NOON
) -> tuple:
    """Build a row for the readings CDC topic."""
    return offset, 0, schemas.READINGS_TOPIC, None, content, created_at
