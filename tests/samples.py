"""Builders for test input rows and files. All flights, airports and corrupt values are synthetic."""

import json
import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.airports import build_airport_dimension
from skyledger.plans.flights import latest_flights
from skyledger.schema import AIRPORT_COLUMNS, REPORT_COLUMNS

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_DECLARED = [(name, _ARROW_TYPES[dtype]) for name, dtype in REPORT_COLUMNS.items()]
_LANDING = [
    ("folder_year", pa.int32()),
    ("folder_month", pa.int32()),
    ("file_name", pa.string()),
    ("landed_at", pa.timestamp("us", "UTC")),
]
SCHEMAS = {
    "flight_reports": pa.schema(_DECLARED + _LANDING),
    "flight_updates": pa.schema(_DECLARED + _LANDING),
    "flight_extracts": pa.schema(_DECLARED),
    "airports": pa.schema([(name, pa.string()) for name in AIRPORT_COLUMNS]),
    "airport_documents": pa.schema([("file_name", pa.string()), ("body", pa.string())]),
}


def utc(*parts: int) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(*parts, tzinfo=timezone.utc)


def report(number: int | None = 1, **values) -> dict:
    """Build a raw report for the given flight number, overriding valid defaults with ``values``."""
    assert set(values) <= set(SCHEMAS["flight_reports"].names)
    return {
        "flightdate": "2021-01-03",
        "reporting_airline": "AA",
        "tail_number": "N1",
        "flight_number_reporting_airline": number,
        "origin": "ATL",
        "dest": "LAX",
        "crsdeptime": 900,
        "crsarrtime": 1100,
        "depdelay": 0.0,
        "arrdelay": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "crselapsedtime": 120.0,
        "flights": 1.0,
        "distance": 1000.0,
        "folder_year": 2021,
        "folder_month": 1,
        "file_name": "first.parquet",
        "landed_at": utc(2021, 2, 10),
    } | values


def airport(iata: str | None, **values) -> dict:
    """Build a raw airport record, overriding valid defaults with ``values``."""
    return {
        "iata": iata,
        "name": f"{iata} Field",
        "city": f"{iata} City",
        "country": "Nowhere",
        "latitude": "33.6",
        "longitude": "-84.4",
        "timezone": "-5",
        "tz_database": "America/New_York",
    } | values


def _table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def reports_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of raw reports with lineage columns, matching the readers' output."""
    return spark.createDataFrame(_table("flight_reports", rows)).selectExpr(
        *REPORT_COLUMNS,
        "file_name AS source_file",
        "landed_at AS ingestion_time",
        "folder_year",
        "folder_month",
    )


def flights_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of the latest record for each flight from raw reports."""
    return latest_flights(reports_frame(spark, rows))


def airports_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build the airport dimension from raw airport records."""
    return build_airport_dimension(spark.createDataFrame(_table("airports", rows)))


def write_delivery(output_dir: Path, name: str, rows: list[dict]) -> None:
    """Write raw reports to a single Parquet file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table("flight_reports", rows), output_dir / f"{name}.parquet")


def write_folder(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``output_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


# Dates around month and year boundaries, plus both daylight saving time transitions.
_DAYS = [
    "2022-03-12",
    "2022-03-13",
    "2022-10-31",
    "2022-11-01",
    "2022-11-06",
    "2022-12-31",
]
_DAYS += ["2023-01-01", "2023-01-02", "2023-01-04", "2023-01-05"]
_CODES = ["ZZA", "ZZB", "ZZC", "ZZD", "ZZE"]
_EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 10001.0]

# Deliberately corrupt values, keyed by target column.
_DIRTY_VALUES = {
    "flightdate": [
        None,
        "",
        "n/a",
        "2022-02-30",
        "2023-1-2",
        "2023-01-02 ",
        "1500-06-15",
    ],
    "reporting_airline": [None, "", "k1", "K1 "],
    "tail_number": [None, "", " "],
    "flight_number_reporting_airline": [None, -1],
    "origin": [
        None,
        "",
        "\\N",
        " ZZA",
        "ZZB ",
        "\tZZA",
        "ZZA\xa0",
        "zza",
        "ZZA\n",
        "ZZX",
    ],
    "dest": [None, "", " ", " ZZB", "ZZC ", "z-z-c", "ZZF"],
    "origincityname": [None, "Łódź", "\U0001f6eb", "\uffee", "x" * 3000],
    "originstate": [None, ""],
    "crsdeptime": [None, -1, 2400, 1275, 9999, 2**62],
    "crsarrtime": [None, -1, 2400, 9999],
    "cancelled": [None, 2.0, math.nan],
    "cancellationcode": ["", "a", " B"],
    "diverted": [None, 1.0],
    "depdelay": _EDGE_CASE_NUMBERS,
    "arrdelay": _EDGE_CASE_NUMBERS,
    "crselapsedtime": [None, 0.0, -5.0, 10001.0],
    "actualelapsedtime": [None, 0.0, math.nan],
    "distance": [None, 0.0, 1.0, 10000.0, 10001.0, math.nan],
}


def edge_case_reports(count: int, seed: int) -> list[dict]:
    """Generate random reports from low-cardinality values so that keys, times and files collide."""
    rng = random.Random(seed)
    choice = rng.choice
    delays = [-20.0, -0.5, 0.0, 0.5, 14.0, 15.0, 15.5, 30.0, 45.0, 60.0, 61.0, 150.0]
    causes = [
        "carrierdelay",
        "weatherdelay",
        "nasdelay",
        "securitydelay",
        "lateaircraftdelay",
    ]
    rows = []
    for _ in range(count):
        departure_minute = rng.randrange(0, 1440, 15)
        arrival_minute = (
            departure_minute + choice([-135, -120, -30, 45, 60, 90, 300])
        ) % 1440
        row = report(
            rng.randrange(6),
            flightdate=choice(_DAYS),
            reporting_airline=choice(["K1", "K1", "K2"]),
            tail_number=choice(["T1", "T1", "T2", "T3", "T4", "T5", "T6"]),
            origin=choice(["ZZA", "ZZA", *_CODES]),
            dest=choice(["ZZA", "ZZA", *_CODES]),
            crsdeptime=departure_minute // 60 * 100 + departure_minute % 60,
            crsarrtime=arrival_minute // 60 * 100 + arrival_minute % 60,
            deptime=choice([None, 5.0, 1230.0]),
            depdelay=choice(delays),
            arrdelay=choice(delays),
            cancelled=float(rng.random() < 0.15),
            cancellationcode=choice([None, None, None, "A", "B", "C", "D"]),
            crselapsedtime=choice([45.0, 60.5, 120.0]),
            actualelapsedtime=choice([44.0, 60.5, 130.0]),
            airtime=choice([None, 30.0, 50.0]),
            **{cause: choice([None, 0.0, 5.0, 15.0]) for cause in causes},
            folder_year=choice([2022, 2023]),
            folder_month=choice([1, 11]),
            file_name=choice(["a.parquet", "b.parquet"]),
            landed_at=choice(
                [utc(2022, 12, 31, 23, 59, 59), utc(2023, 1, 1), utc(2023, 3, 1)]
            ),
        )
        # NaN propagates through sums, so keep one airline (K1) free of corrupt delay values.
        for column, values in _DIRTY_VALUES.items():
            if rng.random() < 0.03 and (
                values is not _EDGE_CASE_NUMBERS or row["reporting_airline"] != "K1"
            ):
                row[column] = choice(values)
        rows += [row] * choice([1, 1, 1, 1, 2])
    return rows


EDGE_CASE_AIRPORTS = [
    airport("ZZA"),
    airport(
        " ZZB ", latitude=" 90 ", longitude="-180", tz_database="\\N", timezone="5.5"
    ),
    airport("ZZC", latitude="-12.25", tz_database="america/new_york", timezone="19"),
    airport("ZZD", latitude="10"),
    airport("ZZD", latitude="10"),
    airport("ZZD", latitude="11", name=None),
    airport("ZZE", longitude="151.2", tz_database="Australia/Lord_Howe"),
    airport("ZZF", latitude="90.01"),
    airport(" ", timezone=None),
    airport("\\N"),
    airport(None),
]


def write_edge_case_folder(output_dir: Path, base_dir: str) -> str:
    """Copy the tables in ``base_dir`` to ``output_dir``, appending edge-case rows to each."""
    tables = {
        name: pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    tables["airports"] = [
        row for row in tables["airports"] if "ZZ" not in (row["iata"] or "")
    ]
    chronic_delay_reports = [
        report(77, flightdate=f"{month}-{day}", arrdelay=20.0 * (day < 10 + late_days))
        for month, late_days in {
            "2022-11": 5,
            "2022-12": 6,
            "2023-01": 9,
            "2023-03": 7,
        }.items()
        for day in range(10, 20)
    ]
    updated_airports = [
        *EDGE_CASE_AIRPORTS[1:4],
        airport("ZZA", latitude=33.60),
        airport("ZZA"),
        7,
        None,
    ]
    extra_rows = {
        "flight_reports": edge_case_reports(2500, seed=1) + chronic_delay_reports,
        "flight_updates": edge_case_reports(800, seed=2),
        "flight_extracts": edge_case_reports(300, seed=1)
        + edge_case_reports(300, seed=3),
        "airports": EDGE_CASE_AIRPORTS,
        "airport_documents": [
            {"file_name": "many.json", "body": json.dumps(updated_airports, indent=2)},
            {"file_name": "lone.json", "body": json.dumps(airport("ZZE"))},
            {
                "file_name": "trailing.json",
                "body": json.dumps([airport("ZZG")]) + " and more",
            },
        ],
    }
    return write_folder(
        output_dir, **{name: tables[name] + extra_rows[name] for name in SCHEMAS}
    )
