"""A small dataset covering many edge cases. All records, including malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from thermocline.schema import MEASURES, RAW_COLUMNS

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(RAW_COLUMNS)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_FIELDS = [(name, pa.string()) for name in RAW_COLUMNS]
_LINEAGE_FIELDS = [("ingested_at", _TIMESTAMP_TYPE), ("source_file", pa.string())]
SCHEMAS = {
    "raw_readings": _RAW_FIELDS,
    "raw_readings_wide": [
        *_RAW_FIELDS,
        ("humidity_pct", pa.string()),
        ("firmware", pa.string()),
    ],
    "raw_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "bronze_readings": [*_RAW_FIELDS, *_LINEAGE_FIELDS],
    "silver_readings": [
        ("machine_id", pa.string()),
        ("timestamp", _TIMESTAMP_TYPE),
        *((name, pa.float64()) for name in MEASURES),
        ("status", pa.string()),
        *_LINEAGE_FIELDS,
        ("processed_at", _TIMESTAMP_TYPE),
    ],
    "machines": [
        ("machine_id", pa.string()),
        ("site", pa.string()),
        ("cell_id", pa.int64()),
        ("model", pa.string()),
        ("temp_limit_celsius", pa.float64()),
    ],
}

_MICROSECOND = timedelta(microseconds=1)
_START = datetime(2026, 3, 27, 21, tzinfo=UTC)
_CELL_MACHINE_IDS = [f"CELL-{n}" for n in range(7)]
_STATUSES = (
    ["OK"] * 5 + ["ERROR"] * 4 + ["WARN"] * 2 + ["error", "ERROR ", "故障", None]
)
_EDGE_CASE_STRINGS = [
    'a, "b"',
    " pad ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    '"',
    "null",
]


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to Parquet in small row groups. Missing tables are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    silver_rows = _generate_silver_rows(rng)
    keys = [row[:2] for row in rng.sample(silver_rows, 60)]
    for _ in range(250):
        offset = timedelta(
            hours=rng.choice([0, 1, 24, 25, 48, 49]), minutes=10 * rng.randrange(6)
        )
        machine_id = rng.choice(["A", "a", "A ", " ", "cell 1", "NEW", None])
        keys.append((machine_id, datetime(2026, 4, 2, 23, tzinfo=UTC) + offset))
    keys += keys[-1:] * 150

    ingestion_times = [
        datetime(2026, 4, 5, tzinfo=UTC) + timedelta(hours=h)
        for h in (-400, -30, 0, 1, 40)
    ]
    extra_values = ["41.5", "n/a", "", None]
    return {
        "silver_readings": silver_rows,
        "bronze_readings": [
            (
                *(text or None for text in _generate_raw_row(rng, keys)),
                rng.choice(ingestion_times),
                rng.choice("xyZ"),
            )
            for _ in range(1200)
        ],
        "raw_readings": [_generate_raw_row(rng, keys) for _ in range(200)]
        + [(None,) * 6, ("",) * 6, RAW_COLUMNS],
        "raw_readings_wide": [
            (*row, rng.choice(extra_values), rng.choice(extra_values))
            for row in [_generate_raw_row(rng, keys) for _ in range(60)] * 2
        ],
        "raw_lines": _generate_lines(rng),
        "machines": [
            *(
                (machine_id, "Köln", 1, "pump", 90.0)
                for machine_id in _CELL_MACHINE_IDS
            ),
            ("RIG", "Köln", 1, "rig", NAN),
            ("A", None, 2, "pump", None),
            ("a", "東京", 2, None, INF),
            ("FLAT", "東京", 2, "pump", 70.0),
            ("😀", "köln", None, "Pump", 175.0),
            ("SILENT", None, None, None, None),
        ],
    }


def _generate_silver_rows(rng: random.Random) -> list[tuple]:
    minute_steps = [
        timedelta(minutes=n) for n in (5, 5, 5, 5, 5, 5, 5, 2, 3, 10, 15, 30, 60)
    ]
    irregular_steps = [
        *minute_steps,
        _MICROSECOND,
        timedelta(minutes=15) + _MICROSECOND,
        timedelta(minutes=30) + _MICROSECOND,
    ]
    short_steps = [timedelta(seconds=n) for n in (1, 9, 20, 30, 300)]
    readings = [
        *_generate_series(rng, "RIG", _START, short_steps, 1200),
        *_generate_series(rng, "A", _START, minute_steps, 400),
        *_generate_series(rng, "a", _START, irregular_steps, 300),
        *_generate_series(
            rng, "A ", datetime(1969, 12, 31, 20, tzinfo=UTC), irregular_steps, 60
        ),
        *_generate_series(
            rng, "😀", datetime(2026, 3, 8, 1, tzinfo=UTC), minute_steps, 40
        ),
        *_generate_series(
            rng, "￮", datetime(2026, 3, 29, 22, tzinfo=UTC), minute_steps, 40
        ),
        ("A", datetime(2036, 3, 28, tzinfo=UTC), 200.0, 1.0, 5.0, "ERROR"),
        ("CELL-0", _START + timedelta(hours=20), 1e30, 2.0, 5.0, "OK"),
        ("ONE", _START, NAN, None, None, None),
        *(
            (machine_id, None, 160.0, None, 5.0, "ERROR")
            for machine_id in ("A", "RIG", "TIMELESS")
        ),
        *(
            ("FLAT", _START + n * minute_steps[0], 70.1, 2.2, 5.3, "OK")
            for n in range(320)
        ),
    ]
    for index, machine_id in enumerate(_CELL_MACHINE_IDS):
        hot_hours = range(min(index, 4), min(index, 4) + 3)
        for hour in range(14):
            temperature = (180 if hour in hot_hours else 70) + round(rng.random(), 2)
            readings.append(
                (
                    machine_id,
                    _START + timedelta(hours=hour),
                    temperature,
                    2.0,
                    5.0,
                    "OK",
                )
            )

    rows = []
    for reading in readings:
        hour = min(reading[1] or _START, _START + timedelta(days=5))
        hour = (
            hour.replace(minute=0, second=0, microsecond=0)
            if hour.year > 1970
            else _START
        )
        delay = timedelta(hours=rng.choice([0, 1, 1, 1, 1, 2, 3, 7, 7, 50]))
        delay += rng.randrange(2) * _MICROSECOND
        rows.append((*reading, hour + delay, "silver.csv", _START))
    rng.shuffle(rows)
    return rows


def _generate_series(
    rng: random.Random,
    machine_id: str,
    timestamp: datetime,
    steps: list[timedelta],
    num_rows: int,
) -> list[tuple]:
    """Generate readings in normal, hot or flatline phases, with status runs and edge-case values."""
    rows = []
    phase = "normal"
    values = []
    status = "OK"
    for _ in range(num_rows):
        if phase != "frozen":
            mean_temperature = 170 if phase == "hot" else 75
            gaussian_params = [(mean_temperature, 3), (2.5, 1), (5, 0.5)]
            values = [round(rng.gauss(*params), 1) for params in gaussian_params]
        row = list(values)
        if rng.random() < 0.1:
            row[rng.randrange(3)] = rng.choice(
                [NAN, INF, -INF, 150.0, 200.0, 200.0, -99.0, -0.0]
            )
        if phase != "frozen" and rng.random() < 0.3:
            row[rng.randrange(1, 3)] = None
        row_status = rng.choice(_EDGE_CASE_STRINGS) if rng.random() < 0.02 else status
        rows.append((machine_id, timestamp, *row, row_status))
        timestamp += rng.choice(steps)
        if rng.random() < 0.06:
            phase = rng.choice(["normal", "normal", "hot", "frozen"])
        if rng.random() < 0.3:
            status = rng.choice(_STATUSES)
    return rows


def _generate_raw_row(rng: random.Random, keys: list[tuple]) -> tuple:
    machine_id, timestamp = rng.choice(keys)
    invalid_timestamps = [
        None,
        "",
        "not set",
        "08/04/2026",
        "2026-02-30T00:00:00",
        "2026-04-01T25:00:00",
    ]
    if timestamp is None or rng.random() < 0.05:
        raw_timestamp = rng.choice(invalid_timestamps)
    else:
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        offset_iso = timestamp.astimezone(
            timezone(timedelta(hours=rng.choice([2, -3.5])))
        ).isoformat()
        variants = [
            naive_iso,
            naive_iso,
            f" {naive_iso} ",
            naive_iso.replace("T", " "),
            f"{naive_iso}Z",
            offset_iso,
        ]
        raw_timestamp = rng.choice(variants)
    temperatures = [
        "71.5",
        "+71.5",
        "7.15e+01",
        " 80 ",
        "150.0",
        "200.0",
        "NaN",
        "-Infinity",
        "60",
    ]
    return (
        machine_id,
        raw_timestamp,
        rng.choice([*temperatures, None, "", "71,5", "∞"]),
        rng.choice(["2.5", "2.5", "2.50", "-1", "Infinity", None, "n/a"]),
        rng.choice(["5", "5", "5", "5.5", "NaN", None]),
        rng.choice([*_STATUSES, *_STATUSES, *_EDGE_CASE_STRINGS, ""]),
    )


def _generate_lines(rng: random.Random) -> list[tuple]:
    row = "A,2026-04-09T00:00:00,70,2,5,OK"
    variants = [
        row,
        f"{row},",
        f"{row},1,retry",
        "A,1",
        "",
        "  ",
        HEADER,
        ",,,,,",
        "a;b;c",
        "# note",
    ]
    variants += ['"A","t","7,5","","5"," OK "', " Ä , 1 ,,,, 故障 ", "back\\slash,1"]
    headers = {
        "plain.csv": [HEADER],
        "late header.csv": ["", "  ", HEADER],
        "_hidden/../ü:1+1%.csv": [HEADER.upper()],
        "short.csv": ["id,time"],
        "0012": [row],
    }
    contents = {
        name: header + rng.choices(variants, k=40) for name, header in headers.items()
    }
    contents |= {"header only.csv": [HEADER], "blank.csv": ["", " "]}
    contents |= {"no line breaks.csv": [HEADER, row * 5000]}
    lines = [
        (name, 3 * index - 5, text)
        for name, file_lines in contents.items()
        for index, text in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return lines
