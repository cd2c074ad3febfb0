"""Small input tables that cover edge cases. All names, values and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from hazeline.standards import POLLUTANTS
from tests.helpers import load_table, save_table

# Includes stations with identical coordinates, on opposite sides of the antimeridian, and near the pole.
STATIONS = [
    ("movil_flota_9na", "city", 4.60, -74.10),
    ("río_9na", "city", 4.60, -74.10),
    ("l'alta_-_sur", "city", 4.70, -74.10),
    ("far_end", "suburbs", 4.86, -74.10),
    ("east", "islands", -16.0, 179.95),
    ("west", "islands", -16.0, -179.95),
    ("pole_a", "arctic", 89.95, 0.0),
    ("pole_b", "arctic", 89.95, 180.0),
    ("ÑANDÚ.x", "unused", 0.0, 0.0),
]
UNREGISTERED_STATIONS = [
    "RÍO_9NA",
    " east",
    "",
    'comma, "quote"\nline',
    "\U0001d400",
    "\uff21",
]
STATION_NAMES = [station for station, *_ in STATIONS[:-1]] + UNREGISTERED_STATIONS

# Report bursts cover a daylight saving gap, a year boundary, and dates a year apart.
BURST_START_TIMES = [
    datetime(2024, 3, 9, 20),
    datetime(2024, 3, 13, 12),
    datetime(2024, 12, 31, 6),
    datetime(2025, 3, 8, 22),
]


def generate_report_times(rng: random.Random, station: str) -> list[datetime]:
    hours = [
        start + timedelta(hours=hour)
        for start in BURST_START_TIMES
        for hour in range(30)
        if rng.random() < 0.85
    ]
    if station == "movil_flota_9na":
        sub_hourly_times = {
            hour + timedelta(microseconds=rng.randrange(3_600_000_000))
            for hour in hours * 3
        }
        return sorted(sub_hourly_times | set(hours))
    if station == "far_end":
        return sorted(
            {
                *hours,
                *(
                    BURST_START_TIMES[0] + timedelta(days=9 * step)
                    for step in range(40)
                ),
            }
        )
    return hours


def readings(rng: random.Random) -> list[tuple]:
    edge_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -9999.0,
        -0.0,
        0.0,
        99999.0,
        12.0,
        12.5,
        54.0,
        37.5,
    ]
    rows = []
    for station_idx, station in enumerate(STATION_NAMES):
        pollutants = (
            ["NO"]
            if station == ""
            else [name for name in POLLUTANTS if name != POLLUTANTS[station_idx % 7]]
        )
        for pollutant in [*pollutants, "pm10", "Viento, ráfaga", None]:
            value = 1.0
            for ts in generate_report_times(random.Random(station_idx), station):
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                    if pollutant != "SO2" or rng.random() < 0.1:
                        value = round(
                            rng.lognormvariate(3, 0.9)
                            * (100 if pollutant == "CO" else 1),
                            1,
                        )
                    delay = timedelta(minutes=rng.choice([5, 5, 5, 90, 60 * 24 * 70]))
                    reported_value = (
                        rng.choice(edge_values) if rng.random() < 0.03 else value
                    )
                    row = [ts, station, pollutant, reported_value, ts + delay]
                    if rng.random() < 0.02:
                        row[rng.randrange(2)] = None
                    rows.append(tuple(row))
    rng.shuffle(rows)
    return rows


def make_labelled_row(
    ts: datetime, station: str, scores: list[float], aqi: float | None
) -> tuple:
    angles = 2 * math.pi * ts.hour / 24, 2 * math.pi * ts.month / 12
    cyclical_features = [
        trig_fn(angle) for angle in angles for trig_fn in (math.sin, math.cos)
    ]
    category = 4 if aqi is None else min(4, max(0, math.ceil(aqi / 50) - 1))
    return ts, station, *scores, ts.hour, ts.month, *cyclical_features, aqi, category


def labelled_hours(rng: random.Random) -> list[tuple]:
    rows = [make_labelled_row(BURST_START_TIMES[0], "only_once", [0.0] * 7, 120.0)]
    for station_idx, station in enumerate(STATION_NAMES):
        aqi = 40.0
        for ts in generate_report_times(rng, station):
            scores = [
                -0.949311 if column == station_idx % 7 else rng.gauss(0, 1)
                for column in range(7)
            ]
            if rng.random() < 0.3:
                aqi = rng.choice([None, 30.5, 100.0, 100.5, 160.0, 160.0, 250.0])
            rows.append(
                make_labelled_row(
                    ts, station, scores, None if station == "l'alta_-_sur" else aqi
                )
            )
    rng.shuffle(rows)
    return rows


CSV_LINES = [
    "fecha_hora,estacion,contaminante,valor",
    "",
    " ",
    "2024-03-10T02:30:00,east,PM10,1.5",
    '"2024-03-10 02:30:00","a ""b"", c",PM10,""',
    "2024-03-10T02:30:00, east ,CO,NaN",
    '2024-03-10T02:30:00,5" pipe,CO,-.5e+2',
    "2024-03-10T02:30:00,east,CO,7.",
    "2024-03-10T02:30:00,east,CO,1e999",
    "2024-03-10T02:30:00,east,CO,inf",
    "2024-03-10T02:30:00,east,CO,1d",
    "2024-03-10T02:30:00,east,CO, 1",
    '2024-03-10T02:30:00,east,CO,"7,25"',
    "2024-03-10T02:30:00,east,CO,7,25",
    "2024-03-10T02:30:00;east;CO;7",
    '2024-03-10T02:30:00,"east,CO,7',
    '2024-03-10T02:30:00,"",CO,x',
    "2024-03-10T24:00:00,,CO,x",
    "2025-02-29T00:00:00,east,CO,1",
    "2024-03-10,east,CO,1",
    "2024-03-10T02:30:00Z,east,CO,1",
    ",,,",
    '2024-03-10T02:30:00,"' + 'x"",' * 20_000 + '",CO,1',
]


def write_edge_case_tables(output_dir: Path, source_dir: str) -> str:
    """Write every input table. The pages, models, scaler and bands are copied from ``source_dir``."""
    rng = random.Random(7)
    labelled_rows = labelled_hours(rng)
    prediction_log = [
        ("any", row[0], row[1], row[-1], rng.randrange(5)) for row in labelled_rows
    ]
    prediction_log += [
        ("Any", row[0], row[1], row[-1], rng.choice([0, 3]))
        for row in labelled_rows
        if row[-1] < 2
    ]
    save_table(output_dir, "readings", readings(rng))
    save_table(output_dir, "labelled_hours", labelled_rows)
    save_table(output_dir, "prediction_log", prediction_log)
    save_table(output_dir, "stations", STATIONS)
    save_table(
        output_dir,
        "csv_lines",
        [
            ("export.csv", line_no, line)
            for line_no, line in enumerate(CSV_LINES * 2, 1)
        ],
    )
    for name in ("report_pages", "tree_nodes", "stored_scaler", "index_bands"):
        save_table(output_dir, name, load_table(source_dir, name))
    return str(output_dir)
