"""Generate a small, fully synthetic dataset with far more data quality issues than real data."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.builders import INF, NAN, file_name, trip, write_tables
from triplint.columns import DROPOFF, PICKUP, REQUIRED_COLUMNS
from triplint.functions.codes import CODES

MONTHS = {
    "trips_v1": ["2019-12", "2021-10", "2021-11", "2021-13", "2022-11", "2022-12"],
    "trips_v2": [
        "2022-12",
        "2023-01",
        "2023-11",
        "2024-00",
        "2024-03",
        "fixed_2024-03",
        "2024-11",
    ],
    "trips_v3": ["2024-11", "2025-01", "2025-03", "2025-11", "2026-11"],
}
YEARLESS_NAMES = [
    "",
    "021-01.parquet",
    file_name("latest"),
    file_name("+024-01"),
    file_name("2024-05") + "\n",
    ' a "b", c/d=50%+é.parquet ',
]

_ZONE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 264, 265]
_EDGE_CASE_ZONE_IDS = [None, -1, 0, 200, 266, 267, 65535, 65536]
_EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -4.5,
    0.005,
    0.125,
    -0.125,
    1.005,
    5.0,
    99.99,
    100.0,
    700.0,
    1e9,
]
_EDGE_CASE_VALUES = {
    "VendorID": [None, -1, 0, 5, 255, 256],
    PICKUP: [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2087, 6, 9),
        datetime(2024, 3, 10, 2, 30),
    ],
    DROPOFF: [None, datetime(2003, 1, 1), datetime(2024, 3, 10, 3, 10)],
    "passenger_count": [
        None,
        NAN,
        INF,
        -INF,
        -1.0,
        -0.5,
        -0.0,
        0.0,
        2.7,
        7.0,
        255.5,
        256.0,
    ],
    "trip_distance": [None, NAN, INF, -1.0, 0.0, -0.0, 150_000.0],
    "RatecodeID": [None, 0, 7, 99, 256],
    "store_and_fwd_flag": [None, "", "n", " N", "null", "Ñ"],
    "PULocationID": _EDGE_CASE_ZONE_IDS,
    "DOLocationID": _EDGE_CASE_ZONE_IDS,
    "payment_type": [None, 0, 9],
    **dict.fromkeys(
        ("fare_amount", "total_amount", "tip_amount", "airport_fee"), _EDGE_CASE_AMOUNTS
    ),
}
_CODE_TEXTS = [
    None,
    "",
    " ",
    "1",
    "1.0",
    "01",
    " 1 ",
    "\t1",
    "1\n",
    "+1",
    "-0.5",
    "1e0",
    "10E-1",
    "1e999",
    "1.",
    ".5",
]
_CODE_TEXTS += [
    "1,0",
    "1d",
    "0x1",
    "n/a",
    "NaN",
    "Infinity",
    "２",
    "2.7",
    "99",
    "255.9",
    "256",
    "265",
    "65536",
]
_CODE_BOOK = [
    ("VendorID", 1, None, None),
    ("VendorID", 2, None, date(2023, 1, 3)),
    ("VendorID", 2, date(2022, 1, 1), None),
    ("VendorID", 6, date(2021, 11, 2), date(2021, 11, 4)),
    ("RatecodeID", 1, date(2023, 1, 5), None),
    ("RatecodeID", None, None, None),
    ("payment_type", 1, None, None),
    ("payment_type", 1, None, None),
    ("Payment_Type", 9, None, None),
]
_FALLBACK_DAY = {"2021": 7, "2022": 6, "2023": 5, "2024": 3, "2025": 2, "2026": 1}


def _generate_trip_times(rng: Random, month: str) -> tuple[datetime, datetime]:
    year, month_number = month[-7:].split("-")
    if month_number == "11" and rng.random() < 0.3:
        year = rng.choice([year, year, year, "2024"])
        dst_window_start = datetime(int(year), 11, _FALLBACK_DAY[year], 0, 50)
        return tuple(
            dst_window_start + timedelta(seconds=rng.uniform(0, 4800)) for _ in range(2)
        )
    if (year, month_number) == ("2024", "03") and rng.random() < 0.3:
        return tuple(
            datetime(2024, 3, 10, 1) + timedelta(seconds=rng.uniform(0, 10_800))
            for _ in range(2)
        )
    month_start = datetime(int(year), min(max(int(month_number), 1), 12), 1)
    pickup = month_start + timedelta(
        days=rng.randint(-1, 9), seconds=rng.uniform(0, 86_400)
    )
    edge_case_durations = [0, -0.5, -60, -60.5, -3600, -86_400, -86_401]
    return pickup, pickup + timedelta(
        seconds=rng.choice(edge_case_durations + 50 * [rng.uniform(60, 3000)])
    )


def _trips(rng: Random, month: str, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        distance = round(rng.lognormvariate(0.7, 0.7), 2)
        fare = round(3 + 2.5 * distance + rng.random(), 1)
        row = trip(
            month,
            *_generate_trip_times(rng, month),
            VendorID=rng.choice([1, 2, 2, 2, 7 if month > "2025" else 6]),
            RatecodeID=rng.choice([1, 1, 1, 1, 2, 5]),
            PULocationID=rng.choice(_ZONE_IDS),
            DOLocationID=rng.choice(_ZONE_IDS[:6]),
            payment_type=rng.choice([1, 2]),
            trip_distance=distance,
            fare_amount=fare,
            total_amount=fare + rng.choice([2, 2, 2, 2.01, 2.02, 1.98]),
        )
        row.update(
            {
                name: rng.choice(values)
                for name, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.05
            }
        )
        if rng.random() < (0.8 if row["VendorID"] in (6, None) else 0.05):
            row.update(RatecodeID=None, passenger_count=None, store_and_fwd_flag=None)
        rows.append(row)
    return rows


def _generate_duplicates_and_reversals(
    rng: Random, rows: list[dict], file_names: list[str]
) -> list[dict]:
    """Generate duplicates and reversals of sampled rows, assigned to the original file or a different one."""
    duplicates = []
    for row in rng.sample(rows, 40):
        for _ in range(rng.choice([1, 1, 2, 6])):
            duplicate = {
                **row,
                "file_name": rng.choice([row["file_name"], *file_names[:2]]),
                "tolls_amount": -0.0,
            }
            if row["total_amount"] is not None and rng.random() < 0.5:
                duplicate["total_amount"] = -row["total_amount"]
            duplicates.append(duplicate)
    return duplicates


def _issues(rng: Random, originals: list[dict]) -> list[dict]:
    rows = []
    for month, days in {
        "2024-11": [3, 1, 2],
        "2023-01": [1],
        "2022-08": [1, 5],
    }.items():
        snapshot = [row for row in originals if row["file_name"] == file_name(month)]
        for day in days:
            snapshot = (
                [row for row in snapshot if rng.random() < 0.9]
                + snapshot[:3]
                + _trips(rng, month, 8)
            )
            rows += [{**row, "issued_at": datetime(2026, 1, day)} for row in snapshot]
    return rows


def _generate_resubmissions(rng: Random, originals: list[dict]) -> list[dict]:
    """Generate resubmitted trips: unchanged, with edge-case values, or with one or both amounts negated."""
    rows = []
    for original in rng.sample(originals, 150):
        for _ in range(rng.choice([1, 1, 2, 8])):
            row = {
                **original,
                "file_name": file_name(f"resent_2026-0{rng.randint(1, 3)}"),
            }
            row.update(
                {
                    name: rng.choice(values)
                    for name, values in _EDGE_CASE_VALUES.items()
                    if rng.random() < 0.06
                }
            )
            for name in rng.choice(
                [(), (), ("total_amount",), ("fare_amount", "total_amount")]
            ):
                row[name] = row[name] and -row[name]
            sender = rng.choice([None, "", " Süd ", "north"])
            rows.append(
                {
                    **row,
                    "sent_at": datetime(2026, 3, 8, 2, 30),
                    "message_id": len(rows),
                    "sender": sender,
                }
            )
    return rows


def _generate_footer(rng: Random) -> list[dict | None] | None:
    fields = [{"name": name, "data_type": "int64"} for name in REQUIRED_COLUMNS]
    if rng.random() < 0.5:
        return fields
    names = ["airport_fee", "Airport_fee", "VendorID", "vendorid", "note ", "", None]
    types = [
        "int8",
        "int32",
        "int64",
        "float",
        "double",
        "null",
        "null",
        "string",
        None,
    ]
    fields += [
        {"name": rng.choice(names), "data_type": rng.choice(types)}
        for _ in range(rng.randint(0, 4))
    ]
    rng.shuffle(fields)
    return rng.choice([fields, fields, fields, fields[1:], [None, *fields], [], None])


def _generate_archive(rng: Random) -> list[dict]:
    file_names = [
        file_name(f"{year}-{month:02d}")
        for year in (2021, 2022, 2023)
        for month in range(1, 14)
    ]
    file_names += [
        *YEARLESS_NAMES,
        "Yellow_tripdata_2021-01.parquet",
        file_name("2021-01_flagged"),
        file_name("😀_2020-01"),
    ]
    rows = [
        {
            "folder": "no trips",
            "file_name": "notes.txt",
            "size_bytes": 1,
            "footer": None,
        }
    ]
    rows += [
        {"folder": "no columns", "file_name": name, "size_bytes": 1, "footer": []}
        for name in file_names[:2]
    ]
    for folder_index, file_count in enumerate(
        [len(file_names), 20, 9, 5, 5, 4, 3, 3, 2, 2, 2, 1, 1, 1]
    ):
        for name in rng.sample(file_names, file_count):
            size = rng.choice([0] + 15 * [1000])
            rows.append(
                {
                    "folder": f"é /{folder_index}",
                    "file_name": name,
                    "size_bytes": size,
                    "footer": _generate_footer(rng),
                }
            )
    return rows


def write_edge_case_tables(folder: Path, yearless_names: bool, seed: int = 1) -> str:
    """Write each table as three part files. ``yearless_names`` adds file names that a strict audit rejects."""
    rng = Random(seed)
    tables = {}
    for table, months in MONTHS.items():
        rows = [row for month in months for row in _trips(rng, month, 130)]
        rows += _generate_duplicates_and_reversals(
            rng, rows, [file_name(month) for month in months]
        )
        if yearless_names:
            rows += [
                {**row, "file_name": name}
                for name in YEARLESS_NAMES
                for row in _trips(rng, "2024-11", 15)
            ]
        rng.shuffle(rows)
        tables[table] = rows
    tables["trips_reissued"] = _issues(rng, tables["trips_v2"] + tables["trips_v3"])
    tables["trips_v1"] += [
        trip("2021-10", RatecodeID=code, PULocationID=2**32 + 9)
        for code in (1.5, 99.9, NAN, INF)
    ]
    tables["trips_v3"] += 1200 * [
        trip("2025-01", "2025-01-05 08:00", "2025-01-05 08:00")
    ]

    input_file_names = {
        file_name(month) for months in MONTHS.values() for month in months[1:]
    }
    input_file_names |= {
        file_name("2023-09"),
        file_name("2030-01"),
        "old/" + file_name("2022-08"),
        file_name("x/y_2022-07"),
    }
    arrival_times = {
        name: datetime(rng.randint(2023, 2025), 1, 1)
        for name in sorted(input_file_names)
    }
    boroughs = ["North", "South", " South", None]
    return write_tables(
        folder,
        parts=3,
        **tables,
        trips_text=[
            trip(**{code.name: text for code in CODES})
            for text in _CODE_TEXTS + _CODE_TEXTS[:5]
        ],
        input_files=[
            {"file_name": name, "arrived_at": arrived_at}
            for name, arrived_at in arrival_times.items()
        ],
        file_footers=_generate_archive(rng),
        zone_lookup=[
            {
                "LocationID": zone,
                "Borough": rng.choice(boroughs),
                "Zone": f"Zone {zone % 9}",
            }
            for zone in [*range(1, 13), 264, 265, 266]
        ],
        code_book=[
            dict(zip(("column_name", "code", "valid_from", "valid_to"), entry))
            for entry in _CODE_BOOK
        ],
        trips_resent=_generate_resubmissions(
            rng, tables["trips_v1"] + tables["trips_v3"]
        ),
    )
