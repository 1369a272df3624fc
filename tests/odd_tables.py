"""Small input tables with edge-case rows. All malformed text here is synthetic test data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbline.sources.tables import SCHEMAS
from tests.samples import wire_line

# Tables that may contain duplicate rows, and the columns that are never null.
TABLES_WITH_DUPLICATES = (
    "cab_messages",
    "rider_messages",
    "trips",
    "cab_pings",
    "ride_requests",
)
NON_NULL_COLUMNS = {
    "trip_lines": ("line_text",),
    "cab_pool": ("cab_id",),
    "assignment_log": ("cab_id", "cust_id"),
    "map_calls": ("kind",),
}
PRESERVED_COLUMNS = ("ts", "logged_at", "line_no", "request_id", "ping_id")

EDGE_CASE_FLOATS = [
    float("nan"),
    float("inf"),
    0.0,
    90.0,
    -90.0,
    180.0,
    -180.0,
    180.5,
    1e-7,
]
EDGE_CASE_IDS = [
    "",
    "0",
    "00",
    "0 ",
    "a,b",
    'say "hi"',
    "web-guest",
    "Web-Guest",
    "車" * 200,
]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    " ",
    "NaN",
    "1e1",
    "+40.",
    "-.5",
    "\t40.72\r\n",
    "40,72",
    "٤٠",
    "91",
    "9" * 50,
]
EDGE_CASE_LINES = [
    "",
    " \t",
    ",,,,,,,,,,,,,,,,,,,",
    wire_line(" "),
    wire_line('"17"') + ",surplus",
    wire_line(lat="NaN"),
    wire_line(lat=0, lon=0),
    wire_line(lat=90, lon=-180),
    wire_line().replace("2023-02-06", "2023-02-30"),
    wire_line().replace("9.00", "123456789.005"),
    wire_line().replace(",1,", ",99999999999,"),
    wire_line()[:70],
]
EDGE_CASE_RESPONSES = [
    "",
    "[]",
    '{"hits":{"hits":[{"_id":"1"',
    '{"hits":{"hits":{"_id":"1"}}}',
    '{"hits":{"hits":[{"_id":"1"}]}} and more',
    '{"hits":{"hits":[{},null,{"_source":{"cab_id":"0","cab_location":{"lat":1e1,"lon":"1e1"}}}]}}',
]
EDGE_CASE_STRINGS_BY_COLUMN = {
    "payload": EDGE_CASE_LINES,
    "line_text": [line.partition(",")[2] for line in EDGE_CASE_LINES],
    "response_json": EDGE_CASE_RESPONSES,
    "lat_text": EDGE_CASE_NUMERIC_STRINGS,
    "lon_text": EDGE_CASE_NUMERIC_STRINGS,
    "kind": ["BOOK", "book ", ""],
}
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2023, 3, 12, 2, 30) + timedelta(0, 0.5),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``source_dir``, replacing about 5% of the values with edge cases."""
    rng = random.Random(0)
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        id_column, *columns = source_table.column_names
        rows = list(
            {
                (row[id_column], row.get("line_no")): row
                for row in source_table.to_pylist()
            }.values()
        )
        for column in (column for column in columns if column not in PRESERVED_COLUMNS):
            edge_cases = _edge_case_values(source_table.field(column))
            edge_cases += [] if column in NON_NULL_COLUMNS.get(name, ()) else [None]
            for i, row in enumerate(
                rng.sample(rows, max(len(edge_cases), len(rows) // 20))
            ):
                row[column] = edge_cases[i % len(edge_cases)]
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=20) + [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as those in ``source_dir``."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _edge_case_values(field: pa.Field) -> list:
    if pa.types.is_struct(field.type):
        return [
            {"lat": lat, "lon": lon}
            for lat in (None, 0.0, 90.0)
            for lon in EDGE_CASE_FLOATS[::2]
        ]
    if pa.types.is_decimal(field.type):
        return [Decimal("0.00"), Decimal("-0.01"), Decimal("99999999.99")]
    if pa.types.is_timestamp(field.type):
        return [*EDGE_CASE_TIMESTAMPS]
    if pa.types.is_floating(field.type):
        return [*EDGE_CASE_FLOATS]
    return (
        [-1, 2**31 - 1]
        if pa.types.is_integer(field.type)
        else [*EDGE_CASE_STRINGS_BY_COLUMN.get(field.name, EDGE_CASE_IDS)]
    )
