"""Test report queries on synthetic boundary-value rows against manually computed results."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest

from tests.awkward_data import HEADER, NAN, write_dataset
from tests.compare import assert_same_rows
from thermocline.analytics import queries as analytics
from thermocline.models import queries as models
from thermocline.quality import queries as quality

MONDAY = date(2026, 3, 23)
YESTERDAY = date(2026, 3, 25)
TODAY = date(2026, 3, 26)
DAY = 24 * 60


def at(minute):
    """Return the timestamp at the given minute offset from the start of ``TODAY``."""
    return (
        None
        if minute is None
        else datetime(2026, 3, 26, tzinfo=UTC) + timedelta(minutes=minute)
    )


def reading(
    minute, temp=70.0, status="OK", *, of="A", vibration=2.0, pressure=5.0, run=3 * DAY
):
    return of, at(minute), temp, vibration, pressure, status, at(run), "x", at(run)


def sent(machine_id, time, temp="70", *, vibration="2", run=0, file="x"):
    raw_timestamp = (
        time if isinstance(time, str) else at(time).strftime("%Y-%m-%dT%H:%M:%S")
    )
    return machine_id, raw_timestamp, temp, vibration, "5", "OK", at(run), file


def machine(name, *, site="S", cell=1, model="m", limit=None):
    return name, site, cell, model, limit


def case(expected, silver=(), bronze=(), machines=(), lines=()):
    tables = {"silver_readings": silver, "bronze_readings": bronze, "raw_lines": lines}
    return tables | {"machines": machines}, expected


BRONZE_ROWS = [
    sent("A", -60, "200"),
    sent("A", -60, "150", run=180, file="y"),
    sent(None, -60),
    sent("B", -60, None),
    sent("C", "soon", "n/a"),
    sent("A", "2026-03-26T01:00:00+02:00", "150.0", run=180, file="y"),
    sent("D", -60, "NaN", run=180, file="y"),
]
REJECTION_REASONS = [
    "superseded",
    "superseded",
    "no_machine",
    "missing_temperature",
    "unreadable_temperature",
]
ONLY_TEMPERATURE = {"vibration": None, "pressure": None}

CASES = {
    analytics.multi_grain_rollup: case(
        silver=[
            reading(-5, 60, vibration=None),
            reading(0, 80, "ERROR"),
            reading(None, NAN, of="B", vibration=4),
        ],
        expected=[
            *(
                ("day", YESTERDAY, name, 1, 0, 60, 60, None, 0, 5, 1)
                for name in ("A", None)
            ),
            *(("day", TODAY, name, 1, 1, 80, 80, 2, 1, 5, 1) for name in ("A", None)),
            *(
                ("day", None, name, 1, 0, None, None, 4, 1, 5, 1)
                for name in ("B", None)
            ),
            *(("week", MONDAY, name, 2, 1, 70, 80, 2, 1, 5, 2) for name in ("A", None)),
            *(
                ("week", None, name, 1, 0, None, None, 4, 1, 5, 1)
                for name in ("B", None)
            ),
            ("all", None, "A", 2, 1, 70, 80, 2, 1, 5, 2),
            ("all", None, "B", 1, 0, None, None, 4, 1, 5, 1),
            ("all", None, None, 3, 1, 70, 80, 3, 2, 5, 3),
        ],
    ),
    analytics.site_hourly_overview: case(
        machines=[machine("A"), machine("B")],
        silver=[
            *(reading(0, 150), reading(5, 50, "ERROR"), reading(None)),
            *(reading(59, 40, of="B"), reading(60, NAN, of="B")),
            reading(0, 150.5, "error", of="C"),
        ],
        expected=[
            ("S", at(0), 3, 2, 1, 0, 70),
            ("S", at(60), 1, 1, 0, 1, None),
            (None, at(0), 1, 1, 0, 1, 150.5),
        ],
    ),
    analytics.machine_limit_breaches: case(
        machines=[machine("A", limit=100), machine("B", limit=NAN)],
        silver=[
            *(reading(0, 100), reading(5, 150), reading(60, 100)),
            *(reading(0, 150, of="B"), reading(None, NAN, of="B")),
        ],
        expected=[
            ("A", at(0), 100, 150, 1, 2, True),
            ("B", None, 150, NAN, 1, 1, False),
        ],
    ),
    analytics.worst_machines_daily: case(
        silver=[
            *(reading(0, status="ERROR", of=f"M{n:02}") for n in range(11)),
            *(reading(0, 151, of="Z"), reading(60, NAN, of="Z")),
            *(reading(-1, 150, of="X"), reading(-1, status="ERROR", of="Y")),
        ],
        expected=[
            (YESTERDAY, 1, "Y", 0, 1, 70),
            (TODAY, 1, "Z", 2, 0, NAN),
            *((TODAY, n + 2, f"M{n:02}", 0, 1, 70) for n in range(9)),
        ],
    ),
    analytics.peer_deviation: case(
        machines=[*map(machine, "ABC"), machine("D", model="other")],
        silver=[
            reading(0, temp, of=name)
            for name, temp in zip("ABCD", (3.4e38, 2e6, 70, 70))
        ],
        expected=[
            ("A", at(0), "m", 3.4e38, 2, 1_000_035, 3.4e38),
            ("B", at(0), "m", 2e6, 2, 1.7e38, -1.7e38),
            ("C", at(0), "m", 70, 2, 1.7e38, -1.7e38),
            ("D", at(0), "other", 70, 0, None, None),
        ],
    ),
    analytics.daily_percentiles: case(
        silver=[
            reading(minute, temp, **ONLY_TEMPERATURE)
            for minute, temp in enumerate([7, 10, 20, 30, 40, 100, NAN], start=-1)
        ],
        expected=[
            ("A", YESTERDAY, "temperature_celsius", 1, 7, 7, 7, 0),
            ("A", TODAY, "temperature_celsius", 5, 12, 30, 88, 10),
        ],
    ),
    analytics.measure_correlations: case(
        silver=[
            reading(0, 1, vibration=1, pressure=4),
            reading(5, 2, vibration=3, pressure=NAN),
            reading(None, 3, vibration=2),
        ],
        expected=[
            ("A", "temperature_vibration", 3, 0.5),
            ("A", "temperature_pressure", 2, None),
            ("A", "vibration_pressure", 2, None),
        ],
    ),
    analytics.daily_distribution_shift: case(
        silver=[
            *(reading(n - 12, n) for n in range(12)),
            *(reading(n, n + 3) for n in range(12)),
            *(reading(DAY + n) for n in range(11)),
        ],
        expected=[("A", TODAY, 12, 12, 3, 0.25)],
    ),
    analytics.correlated_machines: case(
        machines=[*map(machine, "ABCD")],
        silver=[
            *(reading(60 * hour, 70 + hour) for hour in range(-6, 6)),
            *(reading(60 * hour + 59, 70 - 2 * hour, of="B") for hour in range(-6, 6)),
            *(reading(60 * hour, of="C") for hour in range(-6, 6)),
            *(reading(60 * hour, 70 + hour, of="D") for hour in range(-5, 7)),
        ],
        expected=[
            ("A", "B", 1, 12, -1),
            ("A", "C", 1, 12, None),
            ("B", "C", 1, 12, None),
        ],
    ),
    analytics.overheat_clusters: case(
        machines=[*map(machine, "ABCD"), machine("E", cell=2)],
        silver=[
            *(reading(minute, 151, of=name) for name in "ABE" for minute in (-1, 0)),
            *(reading(minute, NAN, of=name) for name in "BC" for minute in (60, 120)),
            *(
                reading(60, 150, of="D"),
                reading(120, 151, of="D"),
                reading(180, 151, of="D"),
            ),
        ],
        expected=[("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1)],
    ),
    analytics.overheat_episodes: case(
        silver=[
            *(reading(-10, 160), reading(5, 170, "ERROR"), reading(20, 150)),
            *(reading(30, NAN), reading(46, 151), reading(62), reading(None, 200)),
        ],
        expected=[
            ("A", at(-10), at(5), 2, 170, 1, at(20)),
            ("A", at(30), at(30), 1, NAN, 0, None),
            ("A", at(46), at(46), 1, 151, 0, None),
        ],
    ),
    analytics.reporting_gaps: case(
        silver=[
            reading(-30),
            reading(-15, 70, "WARN"),
            reading(5, 70, None),
            reading(21),
            reading(None),
        ],
        expected=[
            ("A", at(-15), at(5), 1200, 3, "WARN", None),
            ("A", at(5), at(21), 960, 3, None, "OK"),
        ],
    ),
    analytics.status_durations: case(
        silver=[
            reading(-2, 60, "WARN"),
            reading(10, 100, "ERROR"),
            reading(11, NAN, "ok"),
        ],
        expected=[
            ("A", YESTERDAY, 0, 120, 0, 0, 1, 60),
            ("A", TODAY, 0, 180, 60, 300, 1 / 3, 70),
        ],
    ),
    analytics.error_reliability: case(
        silver=[
            *(reading(minute, status="ERROR", run=90) for minute in (0, 5, 30, 90)),
            *(
                reading(10, status=None),
                reading(50, status="error"),
                reading(100, run=99),
            ),
            *(reading(0, of="B", run=30 * DAY), reading(-1, of="C", run=30 * DAY)),
        ],
        expected=[("A", 3, 2, 900, 1200, 1800), ("B", 0, 0, None, None, None)],
    ),
    analytics.pre_error_context: case(
        silver=[
            reading(-61, 140),
            reading(-60, 90, "WARN", vibration=1, pressure=4),
            reading(-5, NAN, vibration=3),
            *(
                reading(0, 120, "ERROR"),
                reading(5, 120, "ERROR"),
                reading(0, 70, "ERROR", of="B"),
            ),
        ],
        expected=[("A", at(0), 2, 1, 90, 2, 4), ("B", at(0), 0, 0, None, None, None)],
    ),
    analytics.rolling_outliers: case(
        silver=[
            *(
                reading(-10 * n, 70 + (-1) ** n, of=name)
                for name in "AB"
                for n in range(1, 7)
            ),
            *(reading(0, 80), reading(1, 80, of="B")),
        ],
        expected=[("A", at(0), 80, 6, 70, math.sqrt(1.2), 10 / math.sqrt(1.2))],
    ),
    analytics.despiked_hourly_metrics: case(
        silver=[
            *map(
                reading, (-15, 0, 15, 59, 75, 80, 85), (150, 200, 70, 70, 200, 70, NAN)
            )
        ],
        expected=[
            ("A", at(-60), 1, 0, 150, 150, "normal"),
            ("A", at(0), 3, 1, 70, 70, "spike_only"),
            ("A", at(60), 2, 0, 135, 200, "overheated"),
        ],
    ),
    analytics.resample_five_minutes: case(
        silver=[reading(-10, 60), reading(20, 90, vibration=None), reading(51)],
        expected=[
            ("A", at(-10), 60, 2, 5, True),
            *(
                ("A", at(minute), 70 + minute, None, 5, minute == 20)
                for minute in range(-5, 25, 5)
            ),
        ],
    ),
    analytics.fill_missing_measures: case(
        silver=[
            *(reading(-10, vibration=3, pressure=NAN), reading(20, **ONLY_TEMPERATURE)),
            *(reading(21, vibration=None), reading(None, vibration=None)),
        ],
        expected=[
            ("A", at(-10), 3, None, NAN, None),
            ("A", at(20), 3, at(-10), None, None),
            ("A", at(21), None, None, 5, None),
            ("A", None, None, None, 5, None),
        ],
    ),
    analytics.smoothed_temperature: case(
        silver=[
            reading(-30, 60),
            reading(-10, NAN),
            reading(0, 90),
            reading(30, 45),
            reading(None),
        ],
        expected=[("A", at(-30), 60, 60), ("A", at(0), 90, 80), ("A", at(30), 45, 60)],
    ),
    quality.silver_quarantine: case(
        bronze=BRONZE_ROWS,
        expected=[
            (*row, reason) for row, reason in zip(BRONZE_ROWS, REJECTION_REASONS)
        ],
    ),
    quality.delivery_reconciliation: case(
        bronze=BRONZE_ROWS,
        expected=[(at(0), "x", 4, 1, 1, 0, 2, 0), (at(180), "y", 3, 0, 0, 1, 0, 2)],
    ),
    quality.duplicate_conflicts: case(
        bronze=BRONZE_ROWS, expected=[("A", at(-60), 3, 2, 2, 150, 200, True, False)]
    ),
    quality.bronze_column_profile: case(
        bronze=BRONZE_ROWS,
        expected=[
            (TODAY, "machine_id", 7, 1, 4, 1, 0, 0, None, None),
            (TODAY, "timestamp", 7, 0, 3, 25, 1, 0, None, None),
            (TODAY, "temperature_celsius", 7, 1, 6, 5, 1, 1, 70, 200),
            (TODAY, "vibration_ms2", 7, 0, 1, 1, 0, 0, 2, 2),
            (TODAY, "pressure_bar", 7, 0, 1, 1, 0, 0, 5, 5),
            (TODAY, "status", 7, 0, 1, 2, 0, 0, None, None),
        ],
    ),
    quality.file_quality_gate: case(
        bronze=[
            *(*[sent("A", 0)] * 9, sent(" ", "soon", "NaN")),
            *(*[sent("A", 0, file="y")] * 8, sent("A", 0, "Infinity", file="y")),
        ],
        expected=[
            (at(0), "x", 10, 1, 1, 1, 1, False),
            (at(0), "y", 9, 0, 0, 1, 1, True),
        ],
    ),
    quality.csv_file_audit: case(
        lines=[
            *(
                ("x", n, text)
                for n, text in enumerate([" ", HEADER, HEADER, '"a,b",,,,', ",,,,,,"])
            ),
            *(("y", 0, "\t"), ("y", 1, HEADER), ("z", 0, "")),
        ],
        expected=[
            ("x", True, 1, 3, 1, 1, 1),
            ("y", False, 0, 1, 0, 0, 1),
            ("z", False, 1, 0, 0, 0, 0),
        ],
    ),
    quality.arrival_lateness: case(
        bronze=[
            *(sent("A", time, run=360) for time in (-1, 0, 360, 361, "soon")),
            sent("A", 0, run=DAY),
        ],
        expected=[(TODAY, 4, 1, 1, 21_600, 21_660, 21_660)],
    ),
    quality.machine_id_audit: case(
        machines=[machine("P-1"), machine("p_1"), machine("-")],
        bronze=[
            sent("P-1", 0),
            sent(" p1", 0),
            sent(" p1", 0, run=5),
            sent(" ", 0),
            sent(None, 0),
        ],
        expected=[
            ("P-1", "reporting", 1, at(0), None),
            *((name, "silent", 0, None, None) for name in ("p_1", "-")),
            (" p1", "unregistered", 2, at(5), "P-1"),
            (" ", "unregistered", 1, at(0), None),
        ],
    ),
    quality.daily_completeness: case(
        machines=[machine("A")],
        silver=[*map(reading, (-1, 0, 4, 5, None, 6 * DAY)), reading(0, of="B")],
        expected=[
            ("A", YESTERDAY, 1, 1, 1 / 288, 287),
            ("A", TODAY, 3, 2, 2 / 288, 286),
            *(("A", date(2026, 3, day), 0, 0, 0, 288) for day in range(27, 32)),
        ],
    ),
    quality.stuck_sensors: case(
        silver=[
            reading(minute, vibration=NAN, pressure=None)
            for minute in (-15, 0, 15, 31, 46, 60)
        ],
        expected=[("A", "temperature_celsius", at(-15), at(15), 70, 3)],
    ),
    models.vibration_wear_trend: case(
        silver=[
            *(
                reading(minute, vibration=2 + minute / DAY / 2)
                for minute in (*range(29), DAY)
            ),
            reading(2 * DAY, vibration=-0.1),
            *(reading(minute, of="B") for minute in (*range(28), DAY)),
            *(reading(minute, of="C") for minute in (*range(29), DAY - 1)),
        ],
        expected=[("A", 30, 0.5, 6, 1)],
    ),
    models.temperature_imputation: case(
        silver=[
            reading(
                n,
                127 + 2 * (n % 5) + 3 * (n // 5),
                of=name,
                vibration=n % 5,
                pressure=n // 5,
            )
            for name, count in (("A", 30), ("B", 29))
            for n in range(count)
        ]
        + [reading(30, 150.5)],
        bronze=[
            *(sent(name, 0, None) for name in "ABC"),
            sent("A", 5, "n/a", vibration="-1"),
        ],
        expected=[
            *(("A", at(0), 30, 146), ("A", at(5), 30, None)),
            *(("B", at(0), 29, None), ("C", at(0), 0, None)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[object, Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    callspecs = (
        item.callspec for item in request.session.items if item.module is request.module
    )
    case_dirs = {
        spec.params["query"]: tmp_path_factory.mktemp("case") for spec in callspecs
    }

    def run_query(query):
        return query(spark, write_dataset(case_dirs[query], CASES[query][0])).toArrow()

    pool = ThreadPoolExecutor(max_workers=8)
    yield {query: pool.submit(run_query, query) for query in case_dirs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    result = results[query].result()
    expected = [
        dict(zip(result.column_names, row, strict=True)) for row in CASES[query][1]
    ]
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))
