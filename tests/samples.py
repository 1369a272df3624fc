"""Synthetic pings and requests, including edge cases found in real feeds."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.sources.tables import SCHEMAS

START = datetime(2023, 4, 3, 18, tzinfo=UTC)
PING_SCHEMA = (
    "ping_id long, ts timestamp, round_id long, cab_id string, lat double, lon double"
)
REQUEST_SCHEMA = (
    "request_id long, ts timestamp, round_id long, cust_id string, lat double, lon double, "
    "dropoff_lat double, dropoff_lon double"
)

STATION = (40.7242, -73.9846)
TOWN_CENTRES = [(40.72, -73.99), (40.72, -73.99), (-21.3, 179.999), (89.999, 20.0)]
ISOLATED_POINTS = [
    (0.0, 0.0),
    (90.0, 0.0),
    (-90.0, 45.0),
    (10.0, 180.0),
    (10.0, -180.0),
]
LOOKALIKE_IDS = ["7", "07", "7 ", "a", "A", "車7"]


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_input_tables(path: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


def as_pool_rows(pings: list[dict]) -> list[dict]:
    return [
        {**row, "cab_location": {"lat": row["lat"], "lon": row["lon"]}} for row in pings
    ]


def wire_line(sender: object = "17", lat: object = 40.72, lon: object = -73.99) -> str:
    return (
        f"{sender},1,2023-02-06 08:00:00,2023-02-06 08:10:00,2,1.50,{lon},{lat},1,N,"
        "-73.95,40.75,1,9.00,0.50,0.50,2.00,0.00,0.30,12.30"
    )


def as_messages(rows: list[dict]) -> list[dict]:
    """Convert pings or requests to topic messages."""
    return [
        {
            "message_id": row.get("ping_id", row.get("request_id")),
            "ts": row["ts"],
            "payload": wire_line(
                row.get("cab_id", row.get("cust_id")), row["lat"], row["lon"]
            ),
        }
        for row in rows
    ]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_time_fields(seconds: float) -> dict:
    return {"ts": at(seconds), "round_id": int(at(seconds).timestamp() // 2)}


def make_ping(
    ping_id: int, cab_id: str | None, north: float, seconds: float = 0
) -> dict:
    """Build a ping ``north`` thousandths of a degree (about 111 m each) from the town centre."""
    location = {"lat": 40.72 + north / 1000, "lon": -73.99}
    return {
        "ping_id": ping_id,
        "cab_id": cab_id,
        **location,
        **make_time_fields(seconds),
    }


def request(
    request_id: int, north: float, seconds: float = 0, cust_id: str = "rider"
) -> dict:
    """Build a request on the same meridian as :func:`make_ping`."""
    location = {"lat": 40.72 + north / 1000, "lon": -73.99}
    return {
        "request_id": request_id,
        "cust_id": cust_id,
        **location,
        **make_time_fields(seconds),
    }


def make_map_call(
    call_id: int, kind: str, cust_id: str | None, north: float = 0, seconds: float = 0
) -> dict:
    """Build a map call on the same meridian as :func:`make_ping`."""
    location = {"lat_text": str(40.72 + north / 1000), "lon_text": "-73.99"}
    return {
        "call_id": call_id,
        "kind": kind,
        "cust_id": cust_id,
        **location,
        **make_time_fields(seconds),
    }


def random_pings(count: int, seed: int = 0, rounds: int = 2) -> list[dict]:
    """Generate skewed pings: a third share a cab id, a third share a point, 5% are duplicated."""
    return _random_rows(random.Random(seed), count, rounds, "ping_id", "cab_id")


def random_requests(count: int, seed: int = 0, rounds: int = 2) -> list[dict]:
    """Generate requests with the same skew as :func:`random_pings`."""
    return _random_rows(
        random.Random(seed + 1000), count, rounds, "request_id", "cust_id"
    )


def _random_rows(
    rng: random.Random, count: int, rounds: int, id_column: str, sender: str
) -> list:
    sender_ids = [*LOOKALIKE_IDS, *map(str, range(100, 100 + count))]
    rows = [
        {
            id_column: row_id,
            sender: "0" if rng.random() < 1 / 3 else rng.choice(sender_ids),
            **dict(zip(("lat", "lon"), _random_point(rng))),
            **make_time_fields(rng.randrange(rounds * 8) / 4),
        }
        for row_id in rng.sample(range(-count, 10 * count), count)
    ]
    return rows + rng.sample(rows, count // 20)


def _random_point(rng: random.Random) -> tuple[float, float]:
    draw = rng.random()
    if draw < 1 / 3:
        return STATION
    if draw < 0.37:
        return rng.choice(ISOLATED_POINTS)
    if draw < 0.41:
        return rng.uniform(-90, 90), rng.uniform(-180, 180)
    lat, lon = rng.choice(TOWN_CENTRES)
    return min(rng.gauss(lat, 0.003), 90.0), (rng.gauss(lon, 0.003) + 180) % 360 - 180
