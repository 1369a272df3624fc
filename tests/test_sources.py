"""Test the wire format, trip files, topics and stored tables.

The malformed lines are synthetic test data.
"""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from curbline.functions.text import finite, trimmed
from curbline.plans import feeds
from curbline.sources import wire
from curbline.sources.geo_table import GeoTable
from curbline.sources.pool import PoolTable
from curbline.sources.search_responses import with_hits
from curbline.sources.store import COMPACT_EVERY, KeyedTable, PartLog
from curbline.sources.tables import POOL_SCHEMA, TRIP_FIELDS, read_table
from curbline.sources.topics import (
    CAB_TOPIC,
    RIDER_TOPIC,
    KafkaTopics,
    decode_records,
    encode_records,
    open_topics,
)
from curbline.sources.trip_files import route_lines, load_trip_files, read_trip_lines
from tests import brute_force, samples
from tests.comparing import assert_same_rows, to_dicts, sql_rows
from tests.conftest import session_settings
from tests.samples import make_ping, table, wire_line


def test_messages_get_expected_parse_status_and_validation_verdict(spark):
    cases = [
        (wire_line() + "\r\n", "ok", "ok"),
        (wire_line(lat=0, lon=0), "ok", "zero_point"),
        (wire_line().replace("9.00", "nine"), "flagged", "ok"),
        (wire_line() + ",", "flagged", "field_count"),
        (wire_line().rpartition(",")[0], "flagged", "field_count"),
        (wire_line(lat=91), "rejected", "bad_point"),
        (wire_line(lat='"40.72"'), "rejected", "bad_point"),
        (wire_line(sender=" "), "rejected", "no_id"),
        (" \n", "rejected", "empty"),
        (None, "rejected", "empty"),
    ]
    validated_df = wire.validate_messages(table(spark, cases, "payload string"))
    parsed_df = wire.parse_payloads(
        validated_df.selectExpr("payload", "payload AS line", "verdict")
    )
    assert_same_rows(parsed_df.select("line", "status", "verdict"), cases)


def test_encoded_trips_round_trip_or_are_quarantined(spark, odd_data, tmp_path):
    published_df = feeds.encode_trips(spark, odd_data, str(tmp_path))
    assert published_df.filter(
        f"size(split(payload, ',')) <> 20 OR topic <> '{CAB_TOPIC}'"
    ).isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert not quarantined_df.isEmpty()

    normalizers = {
        "string": trimmed,
        "double": finite,
        "timestamp_ntz": lambda col: F.date_trunc("second", col).cast("timestamp_ntz"),
    }
    trips_df = (
        read_table(spark, odd_data, "trips")
        .distinct()
        .join(quarantined_df, "trip_id", "left_anti")
    )
    expected_df = trips_df.withColumns(
        {
            name: normalizers[dtype](F.col(name))
            for name, dtype in trips_df.dtypes
            if dtype in normalizers
        }
    )
    assert_same_rows(
        wire.parse_payloads(published_df).select("trip_id", *wire.WIRE_FIELDS),
        expected_df,
    )


def test_load_trip_files_drops_only_header_and_blank_lines(spark, tmp_path):
    header = ",".join(TRIP_FIELDS)
    line = wire_line().partition(",")[2]
    (tmp_path / "a.csv").write_text(
        "\n".join(["\ufeff" + header, line, "", " ", line, header])
    )
    (tmp_path / "b.csv").write_text(
        "\r\n".join([header, line + ",7", '"' + line, "2", ""])
    )
    (tmp_path / "c.csv").write_text(header)
    trips_df = load_trip_files(spark, f"{tmp_path}/*.csv", f"{tmp_path}/table")
    assert_same_rows(
        trips_df.select("vendor_id", "pickup_lat", "malformed"),
        [(1, 40.72, False)] * 2
        + [(None, None, True), (1, 40.72, True), (None, 40.72, True), (2, None, True)],
    )


def test_control_character_lines_are_malformed_not_blank(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\n" + "\x01\n\x1a\n\x00\n\v\f\n" * 100)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        trips_df = load_trip_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/table")
    assert_same_rows(trips_df.select("malformed"), [(True,)] * 300)


def test_hits_are_parsed_only_when_response_is_single_json_value(spark):
    hits = '"hits":{"hits":[{"_id":"7"}]}'
    cases = {
        f" {{{hits}}}\n": 1,
        f'{{"took":1,"took":2,{hits}}}': 1,
        f'{{{hits}}},"x":1': 0,
        f"{{{hits}}},1": 0,
        f"{{{hits}}}]": 0,
        f"{{{hits}": 0,
        "": 0,
        None: 0,
    }
    responses_df = table(
        spark, list(zip(cases, cases)), "text string, response_json string"
    )
    assert_same_rows(
        with_hits(responses_df).select("text", F.size("hits")), list(cases.items())
    )


def test_split_roles_is_balanced_and_deterministic(spark, medium_data, tmp_path):
    routed_rows = to_dicts(feeds.split_roles(spark, medium_data, str(tmp_path)))
    assert_same_rows(feeds.split_roles(spark, medium_data, str(tmp_path)), routed_rows)
    assert_same_rows(feeds.split_roles(spark, medium_data), routed_rows)
    assert_same_rows(
        [(row["file_id"], row["line_no"], row["line_text"]) for row in routed_rows],
        sql_rows("FROM trip_lines WHERE line_no <> 1", medium_data),
    )
    for lines in [routed_rows, *brute_force.group_by(routed_rows, "file_id").values()]:
        n_riders = sum(row["topic"] == RIDER_TOPIC for row in lines)
        assert abs(n_riders - len(lines) / 2) <= 2.5 * math.sqrt(len(lines))
    routed_rows.sort(key=lambda row: (row["file_id"], row["line_no"]))
    for lines in brute_force.group_by(routed_rows, "topic").values():
        assert [row["sender_id"] for row in lines] == [
            str(n) for n in range(len(lines))
        ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(500)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert_same_rows(
            read_trip_lines(spark, str(tmp_path)).drop("file_id"),
            [
                numbered_line
                for lines in files.values()
                for numbered_line in enumerate(lines, 1)
            ],
        )


def test_cab_ids_wrap_around(spark):
    lines_df = spark.range(1, 10_004).selectExpr(
        "0L AS file_id", "id AS line_no", "'x' AS line_text"
    )
    tail_df = (
        route_lines(lines_df).filter("line_no > 10000").select("line_no", "payload")
    )
    assert_same_rows(tail_df, [(10_001, "9999,x"), (10_002, "0,x"), (10_003, "1,x")])


def test_kafka_record_ids_derive_from_partition_and_offset(spark):
    schema = "value binary, partition int, offset long, timestamp timestamp"
    rows = [(b"a", 1, 0, samples.START), ("é".encode(), 0, 1, samples.START)]
    assert_same_rows(
        decode_records(table(spark, rows, schema)),
        [(1, samples.START, "a"), (65_536, samples.START, "é")],
    )
    assert isinstance(open_topics(spark, "kafka://broker.example:9092"), KafkaTopics)


def test_load_is_published_to_kafka_once_as_unkeyed_records(
    spark, tmp_path, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **options: save_calls.append(options)
    )
    topics = open_topics(
        spark, "kafka://broker.example:9092", {"kafka.acks": "all"}, str(tmp_path)
    )
    messages_df = table(
        spark, [(CAB_TOPIC, "a,b", 7)], "topic string, payload string, line_no long"
    )
    for _ in range(2):
        topics.publish(messages_df, load=3)
    server_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    assert save_calls == [{"format": "kafka", "kafka.acks": "all", **server_options}]
    assert to_dicts(encode_records(messages_df, 3)) == [
        {
            "topic": CAB_TOPIC,
            "value": "a,b",
            "headers": [{"key": "load", "value": b"3"}],
        }
    ]
    with pytest.raises(ValueError, match="other rows or settings"):
        topics.publish(messages_df.union(messages_df), load=3)


def test_subscribe_sets_topic_and_forwards_options(spark, monkeypatch):
    schema = "value binary, partition int, offset long, timestamp timestamp"
    captured_options = {}
    records_df = table(spark, [(b"a", 1, 0, samples.START)], schema)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _, **options: captured_options.update(options) or records_df,
    )
    topics = KafkaTopics(spark, "broker.example:9092", {"startingOffsets": "earliest"})
    assert_same_rows(topics.subscribe(RIDER_TOPIC), [(1, samples.START, "a")])
    assert captured_options == {
        "format": "kafka",
        "subscribe": RIDER_TOPIC,
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "broker.example:9092",
    }


def test_reusing_load_id_with_different_input_raises(
    spark, small_data, medium_data, tmp_path
):
    feeds.trip_file_publish(spark, small_data, f"{tmp_path}/topics")
    for job, data_dir in (feeds.trip_file_publish, medium_data), (
        feeds.split_roles,
        small_data,
    ):
        with pytest.raises(ValueError, match="other rows or settings"):
            job(spark, data_dir, f"{tmp_path}/topics")
    (tmp_path / "a.csv").write_text("header\n1")
    load_trip_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/table")
    (tmp_path / "a.csv").write_text("header\n2")
    with pytest.raises(ValueError, match="other rows or settings"):
        load_trip_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/table")


def test_part_log_append_is_atomic_and_rejects_concurrent_writer(spark, tmp_path):
    log, concurrent_log = (PartLog(spark, str(tmp_path), "id long") for _ in range(2))
    with pytest.raises(PySparkException):
        log.append(0, spark.range(5).select(F.expr("10 div (id - 4) AS id")))
    assert concurrent_log.numbers() == [] and not list(tmp_path.iterdir())
    log.append(0, spark.range(1))
    log.append(0, spark.range(5))
    with pytest.raises(OSError):
        concurrent_log.append(0, spark.range(5))
    assert_same_rows(log.read(), [(0, 0)])


def test_keyed_table_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    def sum_counts(df):
        return df.selectExpr("sum(n) AS n")

    def open_table():
        return KeyedTable(spark, str(tmp_path), "n long", sum_counts)

    for load_id in [*range(COMPACT_EVERY + 1), COMPACT_EVERY, 3]:
        open_table().upsert(spark.range(1, 2, 1, 1).toDF("n"), load_id)
    assert list((tmp_path / "snapshots").glob("load=*"))
    assert_same_rows(open_table().read(), [(COMPACT_EVERY + 1,)])
    assert_same_rows(open_table().read(through=4), [(5,)])


def test_pool_deduplicates_pings_and_never_reinserts_retired_pings(spark, tmp_path):
    pings_df = table(
        spark,
        samples.as_pool_rows([make_ping(n, "A", n) for n in (1, 2, 2, 3)]),
        POOL_SCHEMA,
    )
    pool = PoolTable(spark, str(tmp_path))
    pool.start_from(pings_df.filter("ping_id = 1"))
    for _ in range(2):
        pool.append(pings_df)
        pool.retire(table(spark, [(1,), (3,), (3,), (99,)], "ping_id long"))
    assert_same_rows(pool.read().select("ping_id"), [(2,)])
    assert_same_rows(pool.read(version=0).select("ping_id"), [(1,), (2,), (3,)])


def test_geo_table_search_reads_cells_on_both_sides_of_antimeridian(spark, tmp_path):
    schema = "id long, lat double, lon double"
    geo_table = GeoTable(spark, str(tmp_path), schema)
    geo_table.append(
        table(spark, [(1, 0.001, 179.999), (2, -0.001, -180.0), (3, 0.0, 0.0)], schema)
    )
    assert_same_rows(geo_table.search(0.0, 180.0).select("id"), [(1,), (2,)])


@pytest.mark.parametrize("n_retired, is_broadcast", [(3, True), (4, False)])
def test_retired_ids_are_broadcast_only_within_threshold(
    spark, tmp_path, split_tasks, capsys, n_retired, is_broadcast
):
    pool = PoolTable(spark, str(tmp_path))
    rows = samples.as_pool_rows([samples.make_ping(n, "cab", n) for n in range(9)])
    pool.start_from(samples.table(spark, rows, POOL_SCHEMA))
    pool.retire(spark.range(n_retired).toDF("ping_id"))
    pool.read().explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(
        pool.read().select("ping_id"), [(ping_id,) for ping_id in range(n_retired, 9)]
    )
