"""Generate small random tables with many edge cases: ties, boundary values, nulls, duplicates and hot keys.

All values, including the malformed JSON, are synthetic test data.
"""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from airledger.functions.instants import epoch_micros
from airledger.queries import timeline
from airledger.schemas import READINGS_TOPIC
from tests.building import landed, utc

HOT_KEY_DEVICE = "busy"
DEVICES = [
    "Busy",
    "busy ",
    "",
    "süd",
    "屋上",
    "～",
    "\U0001f32b",
    "é" * 50,
    "x" * 51,
    *(f"d{n:02d}" for n in range(30)),
]
TOWN_COORDINATES = [(51.5, 0.0001), (-16.8, 179.9995), (89.998, 30.0)]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (0.0, 12.0),
    (91.0, 5.0),
    (-16.8, 180.0),
    (-16.8, -180.0),
    (5.0, -181.0),
    (-90.0, 0.0),
]
AQIS = [None, -1, 0, 50, 51, 100, 101, 150, 151, 151, 200, 201, 999]
TEMPERATURES = [None, -0.01, 0.0, 35.0, 35.01, 20.0, 20.0, 20.0, 20.01, -999.99]
BOUNDARY_TIMESTAMPS = [
    timeline.TABLE_START_TIME,
    timeline.PRIOR_DUMP_TIME,
    timeline.RESTORE_SINCE,
    timeline.RESTORE_UNTIL,
    timeline.SYNC_RAN_UNTIL,
    timeline.CHANGE_TOPIC_START_TIME,
    timeline.LANDED_UNTIL - timedelta(days=1),
    timeline.LANDED_UNTIL - timedelta(hours=2),
    timeline.LANDED_UNTIL,
    timeline.DUMP_TIME,
    *timeline.SYNC_WATERMARKS,
]
IMPLAUSIBLE_TIMESTAMPS = [
    utc("1970-01-01 00:00:07"),
    utc("1969-12-31 23:59:59.9995"),
    utc("1500-03-01"),
    utc("2200-01-01"),
]
INVALID_JSON = [
    None,
    "",
    " ",
    "\ufeff{}",
    "{'aqi': 1}",
    "{}{}",
    "{} x",
    "{}]",
    "{},{}",
    '{"aqi": NaN}',
    "a\r\nb",
]
NON_OBJECT_PAYLOADS = [*INVALID_JSON, "null", "[]", "17", '"text"', '[{"aqi": 1}]']
NON_NUMERIC_VALUES = [
    "",
    "n/a",
    "1e2",
    " 5",
    "+5",
    "5.",
    ".5",
    "7\n",
    "٣",
    "NaN",
    True,
    [1],
    {"raw": 1},
]
EDGE_CASE_NUMBERS = [*NON_NUMERIC_VALUES, None, "-2.5", "007", 0.5, 1e-05, 20.1234565]
EDGE_CASE_TEMPERATURES = [
    1.005,
    "-1.005",
    999.994,
    999.995,
    "B9A=",
    "/gw=",
    "AJxA",
    "gA==",
    "1234",
    "true",
    "B9A",
    "B=A=",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    17,
    "",
    "2026-01-03",
    "2026-02-30T10:00:00Z",
    "2026-01-03T24:00:00Z",
    "2026-01-03T14:59:60Z",
    "2026-01-03T14:58:00.1234567Z",
    "2026-01-03T14:58:00+0100",
    "2026-01-03T14:58:00Z\n",
    "2026-01-03t14:58:00z",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 5)
        )
        return self.random.sample(rows, len(rows))

    def moment(self) -> datetime:
        minutes = self.pick(
            [0, 0, 0, -5, 1, 15, 30, 60, -60, 420, 480, self.random.randint(-40, 40)]
        )
        return self.pick(BOUNDARY_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=self.pick([0, 0, 0, 0, 1, -1])
        )

    def position(self, device_id: str) -> tuple[float, float]:
        if self.chance(0.08):
            return self.pick(EDGE_CASE_COORDINATES)
        latitude, longitude = TOWN_COORDINATES[
            sum(map(ord, device_id)) % len(TOWN_COORDINATES)
        ]
        longitude = (longitude + self.random.uniform(-0.007, 0.007) + 180) % 360 - 180
        return round(
            min(latitude + self.random.uniform(-0.007, 0.007), 90.0), 6
        ), round(longitude, 6)

    def reading(self) -> tuple:
        device_id = HOT_KEY_DEVICE if self.chance(1 / 3) else self.pick(DEVICES)
        aqi = self.pick(AQIS) if self.chance(0.6) else self.random.randint(20, 220)
        event_time = (
            self.pick(IMPLAUSIBLE_TIMESTAMPS) if self.chance(0.03) else self.moment()
        )
        return (
            device_id,
            *self.position(device_id),
            aqi,
            self.pick(TEMPERATURES),
            event_time,
        )

    def fields(self, reading: tuple) -> dict:
        tz = timezone(timedelta(minutes=self.pick([0, 0, 330, -480])))
        iso_timestamp = reading[-1].astimezone(tz).isoformat(self.pick("TT "))
        iso_timestamp = iso_timestamp.replace("+00:00", self.pick(["Z", "", "+00:00"]))
        fields = dict(
            zip(("device_id", "latitude", "longitude", "aqi", "temperature"), reading),
            timestamp=iso_timestamp,
        )
        edge_case_overrides = [
            {
                self.pick(["latitude", "longitude", "aqi", "temperature"]): self.pick(
                    EDGE_CASE_NUMBERS
                )
            },
            {"aqi": self.pick([2**31, 2**31 - 1, -(2**31), 150.5, "100.49"])},
            {"temperature": self.pick(EDGE_CASE_TEMPERATURES)},
            {"timestamp": self.pick(EDGE_CASE_TIMESTAMPS)},
            {"device_id": self.pick([None, 17, True, ["a"]])},
            {"AQI": 7, "battery": {"percent": 9}, "ok": False},
        ]
        return fields | self.pick(edge_case_overrides) if self.chance(0.35) else fields

    def text(self, payload: dict) -> str | None:
        text = json.dumps(
            payload, indent=self.pick([None, None, 1]), ensure_ascii=self.chance(0.5)
        )
        if self.chance(0.05):
            return self.pick(NON_OBJECT_PAYLOADS)
        return (
            self.pick([text[: self.random.randrange(len(text))], text + "}"])
            if self.chance(0.04)
            else text
        )

    def arrival(self, reading: tuple) -> datetime:
        if reading[-1] in IMPLAUSIBLE_TIMESTAMPS:
            return self.moment()
        delay_minutes = self.pick([0, 0, 0, 0, -1, 5, 60, 24 * 60, 26 * 60])
        return reading[-1] + timedelta(
            minutes=delay_minutes, microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def change(self, reading: tuple) -> str | None:
        row_id = (
            1
            if self.chance(1 / 3)
            else self.pick([None, "12", 12.5, 2**63, *range(2, 200)])
        )
        op = self.pick([*"ccccuuurdd", "D", None])
        before = self.pick(
            [
                None,
                None,
                {"id": row_id},
                "gone",
                self.fields(self.reading()) | {"id": row_id},
            ]
        )
        after = (
            None
            if op == "d" and self.chance(0.8)
            else self.fields(reading) | {"id": row_id}
        )
        ts_ms = self.pick(
            [None, "soon", -1, 10**15, *[epoch_micros(self.moment()) // 1000] * 8]
        )
        return self.text({"before": before, "after": after, "op": op, "ts_ms": ts_ms})

    def places(self, count: int) -> list[tuple[int, int]]:
        offsets = [
            base + step
            for base in (0, 2**16 - 50, 2**20, 2**32 - 50)
            for step in range(count // 8)
        ]
        return self.random.sample(
            [(offset, partition) for offset in offsets for partition in range(3)], count
        )

    def table_row(self, row_id: int) -> tuple:
        device_id, latitude, longitude, aqi, temperature, event_time = self.reading()
        latitude = (
            self.pick([float("nan"), float("inf")]) if self.chance(0.02) else latitude
        )
        temperature = None if temperature is None else Decimal(f"{temperature:.2f}")
        return (
            row_id,
            device_id,
            latitude,
            longitude,
            aqi,
            temperature,
            None if self.chance(0.03) else event_time,
        )

    def stuck_rows(self) -> list[tuple]:
        start = utc("2025-12-22 22:00")
        event_times = [
            start + timedelta(minutes=25 * (step // 2)) for step in range(60)
        ]
        aqi_values = [
            None if step in (8, 19) else 180 + (step > 40) for step in range(60)
        ]
        return [
            (
                5000 - step,
                HOT_KEY_DEVICE,
                *TOWN_COORDINATES[0],
                aqi_values[step],
                Decimal(7),
                event_times[step],
            )
            for step in range(60)
        ]

    def template(self) -> tuple:
        def make_limits(low: float, high: float) -> tuple | None:
            return self.pick(
                [
                    None,
                    *[(low, high, "float")] * 2,
                    (None, high, None),
                    (low, None, "float"),
                ]
            )

        center = self.pick(
            [*TOWN_COORDINATES, *TOWN_COORDINATES, (0.0, 0.0), (None, 3.0)]
        )
        return (
            self.pick([None, "north", "North", "south", "west"]),
            (
                None
                if self.chance(0.1)
                else (*center, self.pick([None, 0, 300, 600, 600]))
            ),
            (
                None
                if self.chance(0.1)
                else (
                    make_limits(50.0, self.pick([150.0, 200.0])),
                    make_limits(0.0, 35.0),
                )
            ),
            self.pick(
                [
                    None,
                    [],
                    *[
                        self.random.choices(
                            [None, "spare", HOT_KEY_DEVICE, *DEVICES], k=4
                        )
                    ]
                    * 8,
                ]
            ),
        )

    def record(self, reading: tuple) -> tuple:
        time_ms = (
            self.pick(["", "-5", "12.5", "1" * 15])
            if self.chance(0.05)
            else str(epoch_micros(reading[-1]) // 1000)
        )
        device_dim = ("device_id", reading[0])
        dimensions = self.pick(
            [
                [],
                [("site", "x"), None, device_dim],
                [("device_id", None), device_dim],
                *[[device_dim]] * 9,
            ]
        )
        edge_case_value = self.pick(
            ["1e3", "-2.5E-2", "1e999", "NaN", " 1", "1.", "+1", None]
        )
        measures = [
            ("aqi", str(reading[3]), "BIGINT"),
            ("latitude", str(reading[1]), "DOUBLE"),
            ("AQI", edge_case_value, "TEXT"),
        ]
        return (
            time_ms,
            "MILLISECONDS",
            dimensions,
            "telemetry",
            "MULTI",
            [*measures, None, (None, "1", "DOUBLE")],
        )


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The topics, landing table and store share readings so that joins match."""
    generator = _TableGenerator(seed)
    readings = [generator.reading() for _ in range(500)]
    telemetry_rows = []
    landing_rows = []
    change_rows = []
    for offset, partition in generator.places(800):
        reading = generator.pick(readings)
        key = generator.pick([reading[0], reading[0], None])
        telemetry_rows.append(
            (
                offset,
                partition,
                key,
                generator.text(generator.fields(reading)),
                generator.arrival(reading),
            )
        )
    for offset, partition in generator.places(800):
        reading = generator.pick(readings)
        landing_rows.append(
            landed(
                offset, generator.change(reading), generator.arrival(reading), partition
            )
        )
    recent_readings = [
        reading
        for reading in readings
        if reading[-1] >= timeline.CHANGE_TOPIC_START_TIME
        and reading[-1] not in IMPLAUSIBLE_TIMESTAMPS
    ]
    for topic, count in {
        READINGS_TOPIC: 700,
        "cdc.public.service_visits": 40,
        READINGS_TOPIC.upper(): 16,
    }.items():
        for offset, partition in generator.places(count):
            reading = generator.pick(recent_readings)
            latency = timedelta(
                minutes=generator.pick([0, 3, 10, 15]),
                microseconds=generator.pick([0, 0, 1, 1999]),
            )
            change_rows.append(
                (
                    offset,
                    partition,
                    topic,
                    None,
                    generator.change(reading),
                    reading[-1] + latency,
                )
            )
    snapshot_rows = [
        generator.table_row(row_id) for row_id in range(1, 900)
    ] + generator.stuck_rows()
    prior_rows = [
        generator.table_row(row[0]) if generator.chance(0.3) else row
        for row in snapshot_rows[::2]
    ] + [generator.table_row(2**40)]
    return {
        "telemetry_messages": generator.with_copies(telemetry_rows),
        "sensor_readings": generator.random.sample(snapshot_rows, len(snapshot_rows)),
        "sensor_readings_prior": prior_rows,
        "change_landing": generator.with_copies(landing_rows),
        "change_messages": generator.with_copies(change_rows),
        "device_templates": generator.with_copies(
            [generator.template() for _ in range(20)]
        ),
        "measure_records": generator.with_copies(
            [generator.record(generator.pick(readings)) for _ in range(300)]
        ),
    }
