"""A synthetic data directory that combines all the edge cases the input schemas allow.

Strings are deliberately malformed, row numbers are sparse and negative, integers reach their type limits,
and the data is skewed: one crash has a third of the fatality records and a third of the revisions.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    make_csv_lines,
    make_dwelling_lines,
    make_population_sheet,
    write_inputs,
)

EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "Unknown",
    "nan",
    "-9",
    "unknown",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Ünï😀",
    "\uffee",
]
EDGE_CASE_SPEEDS = [
    "<40",
    " <40",
    "60.0",
    " 80 ",
    "30.9",
    "60.",
    ".5",
    "-5",
    "1e2",
    "60\n",
    "0",
    "007",
    "2147483648",
    "٦٠",
]
EDGE_CASE_NUMBERS = [None, -9, 0, -1, 13, 200, 2**31 - 1, -(2**31)]
AREAS = [
    "Ashvale",
    "Brookmère",
    "Cole (NSW)",
    "Dunmore",
    "ashvale ",
    "Brookmere",
    "Col",
    "Xy",
    "Far Too Different",
]

TYPICAL_VALUES = {
    "state": ["NSW", "NSW", "Vic", "Qld"],
    "year": [2021, 2022, 2022, 2023, 2024, 2024],
    "month": [1, 4, 12],
    "dayweek": ["Monday", "Friday", "Sunday"],
    "day_of_week": ["Weekday", "Weekend"],
    "time_of_day": ["Day", "Night"],
    "crash_type": ["Single", "Multiple"],
    "speed_limit": ["50", "80", "100"],
    "national_road_type": ["Local Road", "Busway", "Undetermined"],
    "bus_involvement": ["No", "No", "No", "Yes"],
    "heavy_rigid_truck_involvement": ["No", "-9"],
    "articulated_truck_involvement": ["No", "Yes"],
    "christmas_period": ["No", "No", "Yes"],
    "easter_period": ["No", "No", "No", "Yes"],
    "national_lga_name_2021": AREAS,
    "sa4_name_2021": ["North", "North", "South"],
    "national_remoteness_areas": ["City", "City", "Bush"],
    "number_fatalities": [1, 1, 2, 3],
    "age": [0, 16, 17, 25, 40, 64, 65, 199],
    "gender": ["Male", "Female"],
    "road_user": [
        "Passenger",
        "Passenger",
        "Passenger",
        "Pedestrian",
        "Cyclist",
        "Other/-9",
    ],
}

DIMENSION_FILES = {
    "dim_time.csv": [
        "time_of_day,time_of_day_id",
        "Day,1",
        '"Ni""g,ht",2.0',
        "",
        ",3,surplus",
    ],
    "dim_time.again.csv": ["time_of_day_id", "4", "04"],
    "dim_time.late.csv": ["time_of_day_id", "4"],
    "dim_road.csv": ['"road_id",speed_limit,speed_limit', "1,-2147483648,x", "2"],
    "dim_road.faults.csv": [
        "road_id,speed_limit,speed_category",
        "3,2147483648,",
        "4, 5,",
        "5,1.5," + "é" * 21,
        "x,+1,",
    ],
    "dim_holiday.csv": ["holiday_id,easter_period", "1,TRUE", "2,fAlse", '3,""'],
    "dim_holiday.faults.csv": ["holiday_id,easter_period", "7,yes", ",true"],
    "dim_crash_type.csv": ["crash_type_id,crash_type", "1," + "😀" * 20],
    "dim_vehicle.csv": ["vehicle_id,colour", "1,red"],
    "dim_date.csv": ["date_id,year,month", "1,2024,1"],
    "dim_person.csv": ["person_id"],
    ".no name": ["a,A,,a`b.c", "1,x,2,3"],
    "dim_timetable.csv": [
        "flag,whole,huge,part,word,none",
        "true,-1,9223372036854775808,1.50,1.,",
        "FALSE,2,1,2,2",
    ],
}
FACT_FILES = {
    "fact_person_fatality.1.csv": [
        "fact_person_fatality_id,time_of_day_id,road_id,date_id,fatality_count",
        "1,2.0,1,1,1",
        "2,,",
    ],
    "fact_person_fatality.2.csv": ["road_id,fact_person_fatality_id", "3,3"],
    "fact_person_fatality.3.csv": [
        "fact_person_fatality_id,crash_id,note",
        "4,9223372036854775807,a",
        "5,9223372036854775808",
    ],
    "fact_person_fatality.4.csv": ["fact_person_fatality_id,road_id", "3,99", ",99"],
    "fact_person_fatality_old.csv": ["fact_person_fatality_id", "1"],
    "fact_fatal_crash.csv": ["crash_id,location_id", "1,1"],
}


def write_edge_case_inputs(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def random_value(name: str) -> object:
        # Mining runs once per state, so limit the number of invalid states.
        edge_cases = {
            "speed_limit": EDGE_CASE_SPEEDS + EDGE_CASE_TEXT,
            "state": [None, "nan", ""],
        }.get(name, EDGE_CASE_TEXT)
        if rng.random() < (0.15 if name == "speed_limit" else 0.05):
            return rng.choice(
                EDGE_CASE_NUMBERS
                if isinstance(TYPICAL_VALUES[name][0], int)
                else edge_cases
            )
        return rng.choice(TYPICAL_VALUES[name])

    def random_timestamp() -> datetime:
        start = rng.choice(
            [datetime(1969, 12, 1), datetime(2022, 12, 31), datetime(2023, 12, 31)]
        )
        return start + timedelta(
            days=rng.choice([0, 1, 2, 30, 31, 90]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )

    def generate_records(count: int, hot_key_fraction: float) -> list[dict]:
        row_numbers = [
            -9,
            -(2**63),
            2**63 - 1,
            *range(count // 2),
            *rng.sample(range(10**6, 10**15), count // 2),
        ]
        return [
            {
                **{name: random_value(name) for name in TYPICAL_VALUES},
                "src_row": row_number,
                "crash_id": (
                    1
                    if rng.random() < hot_key_fraction
                    else rng.choice([None, -9, 2**63 - 1, *range(250)])
                ),
                "reported_at": None if rng.random() < 0.05 else random_timestamp(),
            }
            for row_number in row_numbers
        ]

    revisions = [
        {
            **row,
            "revision_id": row["src_row"],
            "revised_at": random_timestamp(),
            "withdrawn": rng.random() < 0.25,
        }
        for row in generate_records(200, 1 / 3)
        if row["crash_id"] is not None
    ]
    revisions[-1]["crash_id"] = -9
    areas = [
        ("Ashvale", " 1600.0 "),
        ("Ashvale", "1"),
        ("Brookmère", "1600"),
        ("Cole", "0"),
        ("Dunmore", "n.a."),
    ]
    areas += [
        ("Dunmore", "5"),
        (None, "3"),
        ("SubTOTAL", "9"),
        ("", "12,345"),
        ("X", "99999999999999999999"),
    ]
    return write_inputs(
        data_dir,
        crash_records=[
            {**row, "notes": rng.choice([None, "nan", "a note"])}
            for row in generate_records(500, 0.02)
        ],
        fatality_records=generate_records(600, 1 / 3),
        crash_revisions=revisions + revisions[::5],
        population_sheets=[
            *make_population_sheet("Table 1", areas),
            *make_population_sheet("Table 3", [("City", "3000000000"), ("Bush", "0")]),
            {"sheet_name": "Table 1", "row_no": 75, "cells": []},
            {"sheet_name": "Cover", "row_no": 1, "cells": ["Too short for a header"]},
        ],
        dwelling_report=make_dwelling_lines(
            '"\tAshvale ",640,',
            "Ashvale,1",
            '"""Cole"" (NSW)","0"',
            '"A, B",7',
            '"Total",9',
            '"",1',
            "C,..",
            "D, 1",
            "E",
            "",
        ),
        boundary_files=_boundary_files(),
        dimension_csv_lines=make_csv_lines(DIMENSION_FILES),
        fact_csv_lines=make_csv_lines(FACT_FILES),
    )


def _boundary_files() -> list[dict]:
    ring = [[0, -1e-3], [1.5, 0, 9], [-1, 1], [0, -1e-3]]
    features = [
        {
            "properties": {"STE_NAME21": "Victoria", "STE_CODE21": "02"},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        },
        {
            "properties": {"STE_NAME21": "Victoria", "AREASQKM21": 7},
            "geometry": {
                "bbox": [0, 0, 1, 1],
                "coordinates": [[ring, ring], [ring]],
                "type": "MultiPolygon",
            },
        },
        {
            "properties": {"STE_NAME21": "Offshore", "AREASQKM21": "wide"},
            "geometry": None,
        },
        {"properties": None, "geometry": {"type": "Polygon", "coordinates": []}},
    ]
    collection = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=1
    )
    documents = {
        "states.geojson": collection,
        "cut off.geojson": collection[:-2],
        "run on.geojson": collection + " and more",
        "list.geojson": f"[{collection}]",
        "quotes.geojson": collection.replace('"', "'"),
        "feature.geojson": json.dumps({"type": "Feature", "features": features}),
        "empty.geojson": "",
    }
    return [
        {"file_name": name, "content": content} for name, content in documents.items()
    ]
