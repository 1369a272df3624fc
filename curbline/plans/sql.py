"""SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries deliberately use brute force so they are easy to verify. Spark never runs them.
"""

WHITE_SPACE = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
PLAIN_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def is_valid_point(prefix: str = "") -> str:
    """Return SQL that checks whether ``<prefix>lat`` and ``<prefix>lon`` are valid coordinates."""
    # Parquet statistics exclude NaN, so DuckDB may skip a range check that would have rejected it.
    in_range = f"abs({prefix}lat) <= 90 AND abs({prefix}lon) <= 180"
    return f"coalesce(isfinite({prefix}lat) AND isfinite({prefix}lon) AND {in_range}, false)"


def distance_mm(from_prefix: str, to_prefix: str) -> str:
    """Return SQL for the haversine distance in millimetres between points given by column prefix."""
    cos_lat_product = f"cos(radians({from_prefix}lat)) * cos(radians({to_prefix}lat))"
    half_dlon = f"radians({to_prefix}lon - {from_prefix}lon) / 2"
    haversine = f"pow(sin(radians({to_prefix}lat - {from_prefix}lat) / 2), 2) + {cos_lat_product} * pow(sin({half_dlon}), 2)"
    complement = f"pow(sin(radians({to_prefix}lat + {from_prefix}lat) / 2), 2) + {cos_lat_product} * pow(cos({half_dlon}), 2)"
    metres = f"2 * 6371008.8::DOUBLE * atan2(sqrt(abs({haversine})), sqrt(abs({complement})))"
    return f"if({is_valid_point(from_prefix)} AND {is_valid_point(to_prefix)}, floor({metres} * 1000 + 0.5)::BIGINT, NULL)"


def round_of(ts: str = "ts") -> str:
    """Return SQL for the ID of the two-second round containing a timestamp."""
    return f"floor(epoch_us({ts}) / 2000000)::BIGINT"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims whitespace and converts empty strings to null."""
    return f"nullif(trim({expr}, {WHITE_SPACE}), '')"


def try_cast(expr: str, data_type: str = "double") -> str:
    """Return SQL that parses a string as the given Spark type, yielding null if it is invalid."""
    if data_type == "string":
        return expr
    pattern, target_type = {
        "int": ("[+-]?[0-9]+", "INTEGER"),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
            "TIMESTAMP",
        ),
    }.get(data_type, (PLAIN_DECIMAL, data_type))
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {target_type}) END"


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts a double from a JSON number or plain decimal string at ``path``."""
    text = f"({document} ->> '{path}')"
    is_string = f"json_type({document}, '{path}') = 'VARCHAR'"
    return f"if({is_string}, {try_cast(text)}, try_cast({text} AS DOUBLE))"


def parse_lines(table: str, line_col: str, fields: dict[str, str]) -> str:
    """Return SQL that parses comma-separated lines into typed ``fields`` and a ``malformed`` flag."""
    raw_fields = {
        name: trim_to_null(f"f[{position}]") for position, name in enumerate(fields, 1)
    }
    casts = ", ".join(
        f"{try_cast(raw_fields[name], data_type)} AS {name}"
        for name, data_type in fields.items()
    )
    cast_failed = " OR ".join(
        f"({expr} IS NOT NULL AND {name} IS NULL)" for name, expr in raw_fields.items()
    )
    return f"""(
    SELECT *, len(f) <> {len(fields)} OR {cast_failed} AS malformed
    FROM (SELECT *, {casts} FROM (SELECT *, string_split({line_col}, ',') AS f FROM {table})))"""


def single_point_table(lat: float, lon: float) -> str:
    """Return a single-row subquery containing the given coordinates."""
    return f"(SELECT {lat}::DOUBLE AS lat, {lon}::DOUBLE AS lon)"


ALL_REQUESTS = f"(SELECT DISTINCT *, {round_of()} AS round_id FROM ride_requests)"
ALL_PINGS = f"(SELECT DISTINCT *, {round_of()} AS round_id FROM cab_pings)"
ALL_POOL = (
    "(SELECT ping_id, ts, cab_id, cab_location.lat, cab_location.lon FROM cab_pool)"
)
LOG = f"(SELECT *, {round_of()} AS round_id FROM assignment_log)"
RESERVATIONS = f"""(
    SELECT round_id, cust_id, cab_id, request_id FROM {LOG}
    QUALIFY row_number() OVER (
        PARTITION BY round_id, cust_id ORDER BY ts DESC, request_id DESC, entry_id DESC) = 1)"""

REQUESTS = f"(SELECT * FROM {ALL_REQUESTS} WHERE {is_valid_point()})"
PINGS = f"(SELECT * FROM {ALL_PINGS} WHERE {is_valid_point()} AND cab_id IS NOT NULL)"
POOL = f"(SELECT * FROM {ALL_POOL} WHERE {is_valid_point()})"
NEW_PINGS = f"""(
    SELECT ping_id, ts, cab_id, lat, lon FROM {PINGS}
    WHERE ping_id NOT IN (SELECT ping_id FROM cab_pool))"""

DELIVERIES = """(
    SELECT 'cab' AS role, * FROM cab_messages UNION ALL SELECT 'rider', * FROM rider_messages)"""
SCREENED = f"""(
    SELECT *, {round_of()} AS round_id, {trim_to_null("f[1]")} AS id,
        {try_cast(trim_to_null("f[8]"))} AS lat, {try_cast(trim_to_null("f[7]"))} AS lon,
        {try_cast(trim_to_null("f[12]"))} AS to_lat, {try_cast(trim_to_null("f[11]"))} AS to_lon
    FROM (SELECT *, string_split(payload, ',') AS f FROM {DELIVERIES}))"""
CALLS = f"""(
    SELECT *, {try_cast(trim_to_null("lat_text"))} AS lat, {try_cast(trim_to_null("lon_text"))} AS lon
    FROM map_calls)"""

RESPONSES = f"(SELECT *, {round_of()} AS round_id FROM search_responses)"
HITS = f"""(
    SELECT request_id, ts, round_id, (position - 1)::INTEGER AS hit_index, hit,
        hit ->> '$._id' AS doc_id, hit ->> '$._source.cab_id' AS cab_id
    FROM (
        SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS position
        FROM (
            SELECT *, json_extract(
                CASE WHEN json_valid(response_json) THEN response_json END, '$.hits.hits[*]'
            ) AS hits
            FROM {RESPONSES})))"""

FLAT_POINTS = """
    cust_pickup_location.lat AS pickup_lat, cust_pickup_location.lon AS pickup_lon,
    cust_dropoff_location.lat AS dropoff_lat, cust_dropoff_location.lon AS dropoff_lon,
    cab_location.lat AS cab_lat, cab_location.lon AS cab_lon"""


def ranked_pairs(targets: str = POOL, join_condition: str = "true") -> str:
    """Return SQL that joins requests ``r`` to targets ``p``, ranked by distance per request."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist_mm, ping_id)::INTEGER AS rank
    FROM (
        SELECT r.request_id, r.ts, r.round_id, p.ping_id, p.cab_id,
            {distance_mm("r.", "p.")} AS dist_mm
        FROM {REQUESTS} r JOIN {targets} p ON {join_condition}))"""


def first_come_first_served(
    candidates: str, scope: str = "round_id", rank: str = "rank"
) -> str:
    """Return SQL for the candidates selected by greedy matching in arrival order within each scope."""
    return f"""(
    WITH RECURSIVE candidates AS MATERIALIZED (SELECT *, {scope} AS scope FROM {candidates}),
    turns AS MATERIALIZED (
        SELECT scope, request_id, list(cab_id ORDER BY {rank}) AS cabs,
            row_number() OVER (PARTITION BY scope ORDER BY ts, request_id) AS turn
        FROM candidates WHERE cab_id IS NOT NULL GROUP BY scope, ts, request_id),
    walk AS (
        SELECT scope, turn, request_id, []::VARCHAR[] AS taken, cabs[1] AS cab_id
        FROM turns WHERE turn = 1
        UNION ALL
        SELECT t.scope, t.turn, t.request_id, w.taken,
            list_filter(t.cabs, lambda cab: NOT list_contains(w.taken, cab))[1]
        FROM (
            SELECT scope, turn, if(cab_id IS NULL, taken, list_append(taken, cab_id)) AS taken
            FROM walk) w
        JOIN turns t ON t.scope = w.scope AND t.turn = w.turn + 1)
    SELECT candidates.* FROM candidates JOIN walk USING (scope, request_id, cab_id)
    QUALIFY row_number() OVER (PARTITION BY scope, request_id ORDER BY {rank}) = 1)"""
