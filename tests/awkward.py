"""Synthetic, deliberately corrupted input data that exercises the boundary conditions of every rule.

Small groups of vessels follow random walks around midnight, month boundaries, the antimeridian, both poles
and (0, 0). Their MMSIs and names cover sort-order edge cases, and their reports include duplicates, ties,
position jumps and late arrivals.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    CENTRE,
    SECONDS_PER_DAY,
    METRES_PER_DEGREE,
    SECONDS_TO_MIDNIGHT,
    to_raw_csv_row,
    at,
    make_incident,
    report,
)

EDGE_CASE_IDS = ["007", "7", "10", "9", "", " 7", "Ø1", "～", "\U0001f6a2", "a/b"]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "@@@ @",
    "PILOT 1",
    "pilot",
    "XRESCUEX",
    ' A, "B" ',
    "C\\",
    "#1",
    "～",
    "\U0001f6a2",
    "<b>&",
]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    " 55.2 ",
    "+55.2",
    "5.52e1",
    "55,2",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "5d",
    ".5",
    "55.",
    ".",
    "\t5",
    "٥",
]
EDGE_CASE_TIMESTAMPS = [
    "31/11/2021 10:00:00",
    "29/02/2020 10:00:00",
    "13/12/2021 24:00:00",
    "13/12/2021 10:00:60",
    "3/12/2021 10:00:00",
    "13/12/2021 10:00:00 ",
    "13/12/2021 10:00:00\n",
    "01/01/0000 00:00:00",
    "10/10/1582 00:00:00",
    "14/03/2021 02:30:00",
]
# The centre of each scenario: (latitude, longitude, time offset in seconds).
SCENARIOS = [
    (*CENTRE, 0),
    (*CENTRE, SECONDS_TO_MIDNIGHT),
    (*CENTRE, SECONDS_TO_MIDNIGHT - 13 * SECONDS_PER_DAY),
    (*CENTRE, SECONDS_TO_MIDNIGHT + 2 * SECONDS_PER_DAY),
    (*CENTRE, SECONDS_TO_MIDNIGHT + 18 * SECONDS_PER_DAY),
    (-17.35, 180.0, SECONDS_PER_DAY),
    (89.9995, 0.0, 4 * SECONDS_PER_DAY),
    (-89.9995, 120.0, 5 * SECONDS_PER_DAY),
    (0.0, 0.0, 9 * SECONDS_PER_DAY),
]


def write_data_folder(output_dir: Path, base: str, seed: int = 1) -> str:
    """Copy the input tables from the `base` directory to `output_dir`, appending the edge-case rows."""
    for name, rows in generate_tables(random.Random(seed)).items():
        base_table = pq.read_table(f"{base}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    positions = [
        row
        for scenario in SCENARIOS
        for mmsi in rng.choices(EDGE_CASE_IDS, k=5)
        for row in _generate_random_walk(rng, mmsi, *scenario)
    ]
    positions += [
        row | _random_fault(rng, row)
        for row in rng.choices(positions, k=len(positions) // 4)
    ]
    rng.shuffle(positions)
    return {
        "ais_positions": positions,
        "ais_reports": _generate_raw_reports(rng, positions),
        "ais_csv_lines": _generate_csv_lines(rng),
        "position_changes": [
            _generate_change(rng, -n, row)
            for n, row in enumerate(rng.choices(positions[:150], k=200), 1)
        ],
        "vessel_statics": [
            _generate_static_message(rng, row)
            for row in rng.choices(positions[:25], k=50)
        ],
        "incidents": [
            _generate_incident(rng, -n, row) for n, row in enumerate(positions[:50], 1)
        ],
        "watch_areas": [
            _random_area(rng, -n, scenario)
            for n, scenario in enumerate(SCENARIOS * 2, 1)
        ],
    }


def _generate_random_walk(
    rng: random.Random, mmsi: str, latitude: float, longitude: float, mid_second: int
) -> list[dict]:
    rows = []
    second = mid_second - rng.randrange(1300)
    end_second = mid_second + rng.randrange(1300)
    north_m = east_m = 0.0
    while second < end_second:
        north_m, east_m = (
            0.8 * offset + rng.uniform(-45, 45) for offset in (north_m, east_m)
        )
        lon_offset = east_m / METRES_PER_DEGREE / math.cos(math.radians(latitude))
        values = {
            "latitude": round(
                max(-90.0, min(90.0, latitude + north_m / METRES_PER_DEGREE)), 6
            ),
            "longitude": round((longitude + lon_offset + 180) % 360 - 180, 6),
            "sog": rng.choice(
                [0.0, 0.49, 0.5, 2.0, 60.0]
                + [17.3 if second < mid_second else 1.1] * 15
            ),
            "cog": rng.choice([0.0, 360.0, round(rng.uniform(0, 359), 1)]),
            "vessel_name": rng.choice(EDGE_CASE_NAMES),
        }
        rows.append(
            report(
                mmsi,
                second,
                delay=rng.choice([0, 0, 1, 5, 9, 300, 600, 601, -1]),
                **values,
            )
        )
        second += rng.choice(
            [1, 2, 10, 10, 10, 20, 30, 30, 31, 60] * 6 + [300, 301, 600, 601]
        )
    gap = rng.choice([3600, 3601])
    return [
        *rows,
        rows[-1]
        | {
            name: rows[-1][name] + timedelta(seconds=gap)
            for name in ("ts", "received_at")
        },
    ]


def _random_fault(rng: random.Random, row: dict) -> dict:
    faults = [
        {},
        {"vessel_name": rng.choice(EDGE_CASE_NAMES)},
        {"mmsi": rng.choice([None, *EDGE_CASE_IDS])},
        {"ts": None},
        {"sog": rng.choice([None, math.nan, -1.0, 102.3, 3.0])},
        {"cog": rng.choice([None, math.nan, 90.0])},
        {"latitude": rng.choice([None, math.nan, 91.0, 55.5])},
        {
            "longitude": rng.choice(
                [
                    None,
                    math.inf,
                    181.0,
                    180.0,
                    -180.0,
                    round(row["longitude"] * 0.99999, 6),
                ]
            )
        },
        {
            "received_at": row["received_at"]
            + timedelta(seconds=rng.choice([200, SECONDS_PER_DAY]))
        },
    ]
    return rng.choice(faults)


def _generate_raw_reports(rng: random.Random, positions: list[dict]) -> list[dict]:
    rows = [
        to_raw_csv_row(row, rng.choice(["a.csv", "_b c=%.csv", "d/e.csv"]))
        for row in positions
    ]
    valid_row = to_raw_csv_row(report("1", 0))
    rows += [valid_row | {"timestamp_raw": text} for text in EDGE_CASE_TIMESTAMPS]
    rows += [
        valid_row | {field: text}
        for field in ("latitude", "sog")
        for text in EDGE_CASE_NUMBERS
    ]
    return rows + [
        valid_row | {"vessel_name": text}
        for text in ("A\nB", '"', '""', ",", '\\"', "\\N", "\t")
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    fields = [
        "13/12/2021 10:00:00",
        "",
        '""',
        '"a,""b"""',
        '"55.2"',
        "x",
        *EDGE_CASE_NUMBERS,
    ] * 3 + ['"', 'a"b', '"a"b', ' "a"']
    lines = [
        ",".join([fields[0], *rng.choices(fields, k=rng.choice([0, 4, 11, 11, 12]))])
        for _ in range(150)
    ]
    lines += [
        None,
        "",
        " ",
        "# Timestamp,x",
        "# Timestamp",
        '"' + '""' * 20_000 + '"',
        "," * 20_000,
        '"' + "x" * 50_000,
    ]
    rows = [
        {"source_file": "awkward.csv", "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]
    return rows + rows[:20]


def _generate_change(rng: random.Random, change_id: int, row: dict) -> dict:
    kind = rng.choice(
        ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
    )
    cdc_metadata = {
        "change_id": change_id,
        "delivered_at": at(rng.randrange(20, 23) * SECONDS_PER_DAY),
        "change_kind": kind,
    }
    return (
        row
        | cdc_metadata
        | rng.choice(
            [{}, {"vessel_name": None}, {"sog": 0.1}, {"sog": 7.0}, {"mmsi": "new"}]
        )
    )


def _generate_static_message(rng: random.Random, row: dict) -> dict:
    attributes = {
        "ship_type": rng.choice([None, "", "Undefined", "Tug", "Cargo"]),
        "length_m": rng.choice([None, -1, 0, 9, 80]),
    }
    return attributes | {
        "mmsi": row["mmsi"],
        "reported_at": row["ts"],
        "vessel_name": rng.choice(EDGE_CASE_NAMES),
    }


def _generate_incident(rng: random.Random, incident_id: int, row: dict) -> dict:
    event_fields = {
        "event_ts": row["ts"],
        "latitude": row["latitude"],
        "longitude": row["longitude"],
    }
    names = {
        "vessel_name_1": rng.choice(EDGE_CASE_NAMES),
        "vessel_name_2": rng.choice(EDGE_CASE_NAMES),
    }
    ids = rng.sample([row["mmsi"], rng.choice([None, row["mmsi"], *EDGE_CASE_IDS])], 2)
    outcome = rng.choice([None, "collision", "Collision", "routine"])
    return (
        make_incident(incident_id, None, *ids, outcome=outcome) | event_fields | names
    )


def _random_area(rng: random.Random, area_id: int, scenario: tuple) -> dict:
    circle = {
        "center_latitude": scenario[0],
        "center_longitude": scenario[1],
        "radius_m": rng.choice([60.0, 90.0, 300_000.0]),
    }
    return circle | {"area_id": area_id, "area_kind": "reserve"}
