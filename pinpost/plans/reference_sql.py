"""Reference SQL of the queries, for DuckDB over the input tables registered
as views under their own names.

Each constant states, independently of the Spark code, what one query
returns; the test suite runs both and compares.  The nearest-postcode
references use a brute-force search over every (coordinate, postcode) pair,
so a bug in the grid join cannot hide on both sides.
"""

# White space trimmed from coordinate text: space, tab, LF, VT, FF, CR.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_PATTERN = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
           "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _num(x: str) -> str:
    v = f"TRY_CAST(trim({x}, {_WS}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, {_PATTERN}) AND isfinite({v}) THEN {v} END)"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, {_WS}) IN ({_TOKENS}))"


def _pct2(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) > 0 THEN CAST(((20000 * ({a}) + ({b})) // (2 * ({b}))) AS DOUBLE) / 100.0 END)"


def _round2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


def _dist(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")


def _in_range(lat: str, lon: str) -> str:
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"


_PARSED = f"""parsed AS (
  SELECT {_num('lat')} AS latitude, {_num('lon')} AS longitude,
         source, device_id, recorded_at, received_at, note
  FROM point_rows)"""

_VALID = f"""{_PARSED},
valid AS (SELECT DISTINCT * FROM parsed WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

_GAZ = f"""gaz AS (
  SELECT * FROM postcode_centroids
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND {_in_range('latitude', 'longitude')})"""


def _nearest(coords: str, radius: float, name: str = "best") -> str:
    """CTE ``name``: nearest in-range postcode within ``radius`` per row of ``coords``."""
    return f"""{name}_pairs AS (
  SELECT c.latitude, c.longitude, g.postcode, g.country, g.admin_district, g.nhs_ha,
         {_dist('c.latitude', 'c.longitude', 'g.latitude', 'g.longitude')} AS distance
  FROM {coords} c CROSS JOIN gaz g
  WHERE {_in_range('c.latitude', 'c.longitude')}),
{name} AS (
  SELECT * FROM {name}_pairs WHERE distance <= {radius}
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance, postcode) = 1)"""


_ENRICHED = f"""{_VALID},
{_GAZ},
coords AS (SELECT DISTINCT latitude, longitude FROM valid),
{_nearest('coords', 100.0)},
rg AS (
  SELECT v.latitude, v.longitude, b.postcode, b.country, b.admin_district, b.nhs_ha, b.distance,
         v.source, v.device_id, v.recorded_at, v.received_at, v.note
  FROM valid v LEFT JOIN best b ON v.latitude = b.latitude AND v.longitude = b.longitude)"""

_RG_COLS = "latitude, longitude, postcode, country, admin_district, nhs_ha, distance"


def _quality(table: str, by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return f"""SELECT {key}count(*) AS total_records,
       count(*) FILTER (WHERE postcode IS NULL) AS null_postcodes,
       count(postcode) AS valid_postcodes,
       {_pct2('count(*) FILTER (WHERE postcode IS NULL)', 'count(*)')} AS pct_null_postcode,
       {_pct2('count(postcode)', 'count(*)')} AS pct_valid_postcode,
       count(DISTINCT postcode) AS distinct_postcodes,
       {_round2('avg(distance)')} AS avg_distance,
       {_round2('stddev_samp(distance)')} AS std_distance
FROM {table}{group}"""


# ------------------------------------------------------------ landed points

VALIDATE_POINT_ROWS_SQL = f"WITH {_VALID} SELECT * FROM valid"

KEEP_NUMERIC_COORDINATES_SQL = f"WITH {_PARSED} SELECT * FROM parsed WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

DROP_MISSING_COORDINATES_SQL = f"SELECT * FROM point_rows WHERE NOT {_missing('lat')} AND NOT {_missing('lon')}"

DROP_DUPLICATE_POINTS_SQL = "SELECT DISTINCT * FROM point_rows"

_REASON = (f"CASE WHEN {_num('lat')} IS NOT NULL AND {_num('lon')} IS NOT NULL THEN NULL "
           f"WHEN {_missing('lat')} OR {_missing('lon')} THEN 'missing' ELSE 'not_numeric' END")

VALIDATION_REJECTS_SQL = f"""SELECT * FROM (SELECT *, {_REASON} AS reason FROM point_rows) WHERE reason IS NOT NULL"""

VALIDATION_SUMMARY_SQL = f"""WITH {_VALID},
r AS (SELECT {_REASON} AS reason FROM point_rows)
SELECT (SELECT count(*) FROM r) AS raw_rows,
       (SELECT count(*) FROM r WHERE reason = 'missing') AS missing_rows,
       (SELECT count(*) FROM r WHERE reason = 'not_numeric') AS non_numeric_rows,
       (SELECT count(*) FROM r WHERE reason IS NULL) - (SELECT count(*) FROM valid) AS duplicate_rows,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM valid WHERE NOT {_in_range('latitude', 'longitude')}) AS out_of_range_rows"""

DUPLICATE_POINT_REPORT_SQL = f"""WITH {_VALID}
SELECT (SELECT count(*) FROM point_rows) AS raw_rows,
       (SELECT count(*) FROM point_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM point_rows)) AS exact_repeat_rows,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude, device_id,
            recorded_at, received_at, note FROM valid)) AS source_only_repeat_rows,
       (SELECT count(*) FROM (SELECT DISTINCT latitude + 0.0, longitude + 0.0 FROM valid)) AS distinct_coordinates"""

DAILY_POINT_VOLUME_SQL = f"""WITH {_VALID},
raw AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, source, count(*) AS raw_rows
        FROM point_rows GROUP BY ALL),
val AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, source, count(*) AS valid_rows
        FROM valid GROUP BY ALL)
SELECT raw.day, raw.source, raw.raw_rows, coalesce(val.valid_rows, 0) AS valid_rows
FROM raw LEFT JOIN val ON raw.day = val.day AND raw.source IS NOT DISTINCT FROM val.source"""

LATE_ARRIVING_ROWS_SQL = """SELECT *, (epoch_us(received_at) - epoch_us(recorded_at)) / 3600000000.0 AS delay_hours
FROM point_rows
WHERE recorded_at IS NOT NULL AND epoch_us(received_at) - epoch_us(recorded_at) > 86400000000"""

REDELIVERED_POINT_ROWS_SQL = """SELECT * FROM (
  SELECT *, min(received_at) OVER (PARTITION BY lat, lon, source, device_id, recorded_at, note) AS first_received_at
  FROM point_rows)
WHERE received_at > first_received_at"""

# ------------------------------------------------------------ enrichment

REVERSE_GEOCODE_POINTS_SQL = f"WITH {_ENRICHED} SELECT {_RG_COLS} FROM rg"

COORDINATE_POSTCODE_CACHE_SQL = f"""WITH {_ENRICHED}
SELECT c.latitude, c.longitude, b.postcode, b.country, b.admin_district, b.nhs_ha, b.distance
FROM (SELECT DISTINCT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude FROM valid) c
LEFT JOIN best b ON c.latitude = b.latitude AND c.longitude = b.longitude"""

CANDIDATE_POSTCODES_WITHIN_RADIUS_SQL = f"""WITH {_VALID},
{_GAZ},
coords AS (SELECT DISTINCT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude FROM valid
           WHERE {_in_range('latitude', 'longitude')}),
pairs AS (
  SELECT c.latitude, c.longitude, g.postcode,
         {_dist('c.latitude', 'c.longitude', 'g.latitude', 'g.longitude')} AS distance
  FROM coords c CROSS JOIN gaz g)
SELECT latitude, longitude,
       CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance, postcode) AS INTEGER) AS rank,
       postcode, distance
FROM pairs WHERE distance <= 100
QUALIFY rank <= 10"""

WIDENING_RADIUS_GEOCODE_SQL = f"""WITH {_VALID},
{_GAZ},
coords AS (SELECT DISTINCT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude FROM valid),
{_nearest('coords', 1600.0)}
SELECT c.latitude, c.longitude, b.postcode, b.distance,
       CAST(CASE WHEN b.distance <= 100 THEN 100 WHEN b.distance <= 200 THEN 200 WHEN b.distance <= 400 THEN 400
            WHEN b.distance <= 800 THEN 800 WHEN b.distance <= 1600 THEN 1600 END AS INTEGER) AS radius_m
FROM coords c LEFT JOIN best b ON c.latitude = b.latitude AND c.longitude = b.longitude"""

UNUSED_POSTCODES_SQL = f"""WITH {_ENRICHED}
SELECT postcode, latitude, longitude FROM gaz
WHERE postcode NOT IN (SELECT postcode FROM rg WHERE postcode IS NOT NULL)"""

UNMATCHED_HOTSPOTS_SQL = f"""WITH {_ENRICHED}
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS points
FROM rg WHERE postcode IS NULL AND {_in_range('latitude', 'longitude')}
GROUP BY ALL"""

DISTRICT_FREQUENCY_SQL = f"""WITH {_ENRICHED}
SELECT country, admin_district, count(*) AS points, count(DISTINCT postcode) AS distinct_postcodes
FROM rg WHERE postcode IS NOT NULL GROUP BY ALL"""

TOP_POSTCODES_PER_DISTRICT_SQL = f"""WITH {_ENRICHED},
counts AS (SELECT admin_district, postcode, count(*) AS count FROM rg
           WHERE postcode IS NOT NULL AND admin_district IS NOT NULL GROUP BY ALL)
SELECT admin_district,
       CAST(row_number() OVER (PARTITION BY admin_district ORDER BY count DESC, postcode) AS INTEGER) AS rank,
       postcode, count
FROM counts QUALIFY rank <= 3"""

DEVICE_MATCH_RATES_SQL = f"""WITH {_ENRICHED}
SELECT device_id, count(*) AS valid_rows, count(postcode) AS matched_rows,
       {_pct2('count(postcode)', 'count(*)')} AS pct_matched
FROM rg GROUP BY device_id"""

QUALITY_STATS_BY_SOURCE_SQL = f"WITH {_ENRICHED} {_quality('rg', 'source')}"

DISTANCE_HISTOGRAM_SQL = f"""WITH {_ENRICHED}
SELECT CAST(10 * floor(distance / 10) AS INTEGER) AS bin_start, count(*) AS points
FROM rg WHERE postcode IS NOT NULL GROUP BY ALL"""

POSTCODE_DAILY_COUNTS_SQL = f"""WITH {_ENRICHED}
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, postcode, count(*) AS points
FROM rg WHERE recorded_at IS NOT NULL AND postcode IS NOT NULL GROUP BY ALL"""

# ------------------------------------------------------------ stored table

ROW_COUNT_SQL = "SELECT count(*) AS count FROM geocoded_points"

POSTCODE_FREQUENCY_SQL = "SELECT postcode, count(*) AS count FROM geocoded_points WHERE postcode IS NOT NULL GROUP BY postcode"

TOP_POSTCODES_SQL = f"{POSTCODE_FREQUENCY_SQL} ORDER BY count DESC, postcode LIMIT 10"

QUALITY_STATS_SQL = _quality("geocoded_points")

NULL_COUNTS_SQL = """SELECT count(*) FILTER (WHERE postcode IS NULL) AS null_postcode,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
       count(*) FILTER (WHERE longitude IS NULL) AS null_longitude
FROM geocoded_points"""

NULL_PERCENTAGES_SQL = f"""SELECT {_pct2("count(*) FILTER (WHERE postcode IS NULL)", "count(*)")} AS pct_null_postcode,
       {_pct2("count(*) FILTER (WHERE country IS NULL)", "count(*)")} AS pct_null_country,
       {_pct2("count(*) FILTER (WHERE latitude IS NULL)", "count(*)")} AS pct_null_latitude,
       {_pct2("count(*) FILTER (WHERE longitude IS NULL)", "count(*)")} AS pct_null_longitude
FROM geocoded_points"""

COVERAGE_SUMMARY_SQL = """SELECT CAST(count(*) FILTER (WHERE postcode IS NULL) AS DOUBLE) * 100.0 / nullif(count(*), 0) AS pct_null_postcode,
       CAST(count(*) FILTER (WHERE country IS NULL) AS DOUBLE) * 100.0 / nullif(count(*), 0) AS pct_null_country,
       count(DISTINCT postcode) AS distinct_postcodes,
       avg(distance) AS avg_distance_to_postcode
FROM geocoded_points"""

PREVIEW_ROWS_SQL = """SELECT * FROM geocoded_points
ORDER BY latitude NULLS LAST, longitude NULLS LAST, postcode NULLS LAST, country NULLS LAST,
         admin_district NULLS LAST, nhs_ha NULLS LAST, distance NULLS LAST
LIMIT 5"""

QUALITY_STATS_LONG_SQL = f"""WITH q AS ({QUALITY_STATS_SQL})
SELECT metric, Valor FROM (
  SELECT 1 AS o, 'total_records' AS metric, CAST(total_records AS DOUBLE) AS Valor FROM q
  UNION ALL SELECT 2, 'null_postcodes', CAST(null_postcodes AS DOUBLE) FROM q
  UNION ALL SELECT 3, 'valid_postcodes', CAST(valid_postcodes AS DOUBLE) FROM q
  UNION ALL SELECT 4, 'pct_null_postcode', pct_null_postcode FROM q
  UNION ALL SELECT 5, 'pct_valid_postcode', pct_valid_postcode FROM q
  UNION ALL SELECT 6, 'distinct_postcodes', CAST(distinct_postcodes AS DOUBLE) FROM q
  UNION ALL SELECT 7, 'avg_distance', avg_distance FROM q
  UNION ALL SELECT 8, 'std_distance', std_distance FROM q) ORDER BY o"""

QUALITY_SERIES_SQL = f"""WITH q AS ({QUALITY_STATS_SQL})
SELECT 'coverage' AS series, 'valid' AS label, pct_valid_postcode AS value FROM q
UNION ALL SELECT 'coverage', 'null', pct_null_postcode FROM q
UNION ALL SELECT 'distance', 'mean', avg_distance FROM q
UNION ALL SELECT 'distance', 'stddev', std_distance FROM q"""

# ------------------------------------------------------------ gazetteer

GAZETTEER_VALIDATION_SQL = """WITH dup AS (SELECT postcode FROM postcode_centroids GROUP BY postcode HAVING count(*) > 1)
SELECT * FROM (
  SELECT postcode, latitude, longitude,
         CASE WHEN postcode IN (SELECT postcode FROM dup) THEN 'duplicate_postcode'
              WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'no_coordinates'
              WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range' END AS reason
  FROM postcode_centroids)
WHERE reason IS NOT NULL"""

COLOCATED_POSTCODES_SQL = """SELECT latitude, longitude, count(DISTINCT postcode) AS n, list_sort(list(DISTINCT postcode)) AS postcodes
FROM (SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, postcode FROM postcode_centroids
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND postcode IS NOT NULL)
GROUP BY latitude, longitude HAVING count(DISTINCT postcode) >= 2"""

# ------------------------------------------------------------ lookup logs

_ATTEMPTS = """att AS (SELECT DISTINCT * FROM lookup_attempts),
sizes AS (SELECT batch_id, run_id, CAST(coalesce(json_array_length(request, '$.geolocations'), 0) AS INTEGER) AS n_points
          FROM lookup_batches),
cls AS (
  SELECT a.*, s.n_points,
         CASE WHEN a.status = 200 THEN
           CASE WHEN a.body IS NULL OR NOT json_valid(a.body) OR json_type(a.body) <> 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_type(a.body, '$.result'), 'NULL') <> 'ARRAY' THEN 'no_result'
                WHEN s.n_points IS NULL OR json_array_length(a.body, '$.result') <> s.n_points THEN 'item_count'
                WHEN NOT coalesce(list_bool_and(list_transform(json_extract(a.body, '$.result[*]'),
                                                               lambda x: json_type(x) = 'OBJECT')), true)
                  THEN 'non_object_item' END END AS invalid_reason
  FROM att a LEFT JOIN sizes s ON a.batch_id = s.batch_id),
acc AS (SELECT *, coalesce(status = 200 AND invalid_reason IS NULL, false) AS acceptable FROM cls),
prog AS (
  SELECT batch_id, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         min(attempt) FILTER (WHERE acceptable) AS accepted_attempt,
         min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at, max(attempt) AS last_attempt
  FROM acc GROUP BY batch_id),
state AS (
  SELECT s.batch_id, s.run_id, s.n_points, coalesce(p.attempts, 0) AS attempts, p.accepted_attempt,
         CASE WHEN p.accepted_attempt IS NOT NULL THEN 'done' WHEN coalesce(p.attempts, 0) >= 5 THEN 'exhausted'
              ELSE 'pending' END AS state,
         p.first_attempt_at, p.last_attempt_at, p.last_attempt
  FROM sizes s LEFT JOIN prog p ON s.batch_id = p.batch_id)"""

_REQUEST_POINTS = """req AS (
  SELECT batch_id, run_id, CAST(i AS INTEGER) AS position,
         TRY_CAST(json_extract_string(request, '$.geolocations[' || i || '].latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(request, '$.geolocations[' || i || '].longitude') AS DOUBLE) AS longitude
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(request, '$.geolocations'), 0) AS BIGINT))) AS i FROM lookup_batches))"""

_ITEMS = """items AS (
  SELECT batch_id, attempt, CAST(i AS INTEGER) AS position,
         json_extract(body, '$.result[' || i || ']') AS item
  FROM (SELECT batch_id, attempt, body, unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS i
        FROM (SELECT DISTINCT * FROM lookup_attempts)
        WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.result') = 'ARRAY'))"""

_FIRST = """CASE WHEN json_type(item, '$.result[0]') = 'OBJECT' THEN json_extract_string(item, '$.result[0].postcode') END AS postcode,
       CASE WHEN json_type(item, '$.result[0]') = 'OBJECT' THEN json_extract_string(item, '$.result[0].country') END AS country,
       CASE WHEN json_type(item, '$.result[0]') = 'OBJECT' THEN json_extract_string(item, '$.result[0].admin_district') END AS admin_district,
       CASE WHEN json_type(item, '$.result[0]') = 'OBJECT' THEN json_extract_string(item, '$.result[0].nhs_ha') END AS nhs_ha,
       CASE WHEN json_type(item, '$.result[0]') = 'OBJECT' THEN TRY_CAST(json_extract_string(item, '$.result[0].distance') AS DOUBLE) END AS distance"""

_ECHO = """TRY_CAST(json_extract_string(item, '$.query.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(item, '$.query.longitude') AS DOUBLE) AS longitude"""

LOOKUP_REQUEST_POINTS_SQL = f"WITH {_REQUEST_POINTS} SELECT * FROM req"

FLATTEN_LOOKUP_RESPONSES_SQL = f"""WITH {_ITEMS}
SELECT batch_id, attempt, position, {_ECHO},
       CAST(CASE WHEN json_type(item, '$.result') = 'ARRAY' THEN json_array_length(item, '$.result') END AS INTEGER) AS n_candidates
FROM items"""

FIRST_CANDIDATE_SQL = f"WITH {_ITEMS} SELECT batch_id, attempt, position, {_FIRST} FROM items"

LOOKUP_ATTEMPT_SUMMARY_SQL = f"""WITH {_ATTEMPTS}
SELECT batch_id, run_id, n_points, attempts, accepted_attempt, state, first_attempt_at, last_attempt_at FROM state"""

INVALID_LOOKUP_RESPONSES_SQL = f"""WITH {_ATTEMPTS}
SELECT batch_id, attempt, invalid_reason AS reason FROM acc WHERE invalid_reason IS NOT NULL"""

PAD_FAILED_BATCHES_SQL = f"""WITH {_ATTEMPTS}, {_REQUEST_POINTS}
SELECT r.batch_id, r.position, r.latitude, r.longitude, CAST(NULL AS VARCHAR) AS postcode,
       CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS admin_district, CAST(NULL AS VARCHAR) AS nhs_ha,
       CAST(NULL AS DOUBLE) AS distance
FROM req r JOIN state s ON r.batch_id = s.batch_id WHERE s.state = 'exhausted'"""

_ENRICH_LOG = f"""{_ATTEMPTS}, {_REQUEST_POINTS},
chosen AS (
  SELECT a.batch_id, a.body FROM acc a JOIN state s ON a.batch_id = s.batch_id
  WHERE s.state = 'done' AND a.acceptable
  QUALIFY row_number() OVER (PARTITION BY a.batch_id ORDER BY a.attempt, a.attempted_at, a.body) = 1),
answered AS (
  SELECT batch_id, CAST(i AS INTEGER) AS position, json_extract(body, '$.result[' || i || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS i FROM chosen)),
enriched AS (
  SELECT batch_id, position, {_ECHO}, {_FIRST}, true AS ok FROM answered
  UNION ALL
  SELECT r.batch_id, r.position, r.latitude, r.longitude, NULL, NULL, NULL, NULL, NULL, false
  FROM req r JOIN state s ON r.batch_id = s.batch_id WHERE s.state = 'exhausted')"""

ENRICH_FROM_LOOKUP_LOG_SQL = f"WITH {_ENRICH_LOG} SELECT * FROM enriched"

LOOKUP_QUALITY_STATS_SQL = f"WITH {_ENRICH_LOG} {_quality('enriched')}"

RESUME_LOOKUP_RUN_SQL = f"""WITH {_ATTEMPTS}
SELECT batch_id, run_id, attempts AS attempts_done, CAST(coalesce(last_attempt, 0) + 1 AS INTEGER) AS next_attempt
FROM state WHERE state = 'pending'"""

LOOKUP_FAILURE_HOURLY_SQL = f"""WITH {_ATTEMPTS}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', attempted_at))) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE acceptable) AS accepted,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(*) FILTER (WHERE status = 200 AND NOT acceptable) AS bad_200
FROM acc GROUP BY 1"""

LOOKUP_LATENCY_BY_RUN_SQL = """WITH att AS (SELECT DISTINCT * FROM lookup_attempts),
runs AS (SELECT run_id, count(*) AS batches FROM lookup_batches GROUP BY run_id),
t AS (SELECT b.run_id, count(*) AS attempts, count(*) FILTER (WHERE a.status IS NULL) AS no_response,
             avg(a.elapsed_ms) AS mean_elapsed_ms, max(a.elapsed_ms) AS max_elapsed_ms
      FROM att a JOIN lookup_batches b ON a.batch_id = b.batch_id GROUP BY b.run_id)
SELECT r.run_id, r.batches, coalesce(t.attempts, 0) AS attempts, coalesce(t.no_response, 0) AS no_response,
       t.mean_elapsed_ms, t.max_elapsed_ms
FROM runs r LEFT JOIN t ON r.run_id = t.run_id"""

ECHO_MISMATCHES_SQL = f"""WITH {_ITEMS}, {_REQUEST_POINTS},
flat AS (SELECT batch_id, attempt, position, {_ECHO} FROM items)
SELECT f.batch_id, f.attempt, f.position, f.latitude, f.longitude,
       r.latitude AS requested_latitude, r.longitude AS requested_longitude
FROM flat f LEFT JOIN req r ON f.batch_id = r.batch_id AND f.position = r.position
WHERE f.latitude IS NULL OR f.longitude IS NULL OR r.batch_id IS NULL
   OR NOT coalesce(f.latitude = r.latitude, false) OR NOT coalesce(f.longitude = r.longitude, false)"""

LOOKUP_VS_JOIN_AGREEMENT_SQL = f"""WITH {_ENRICH_LOG}, {_GAZ},
rows_ AS (SELECT latitude, longitude, postcode AS service_postcode FROM enriched
          WHERE ok AND latitude IS NOT NULL AND longitude IS NOT NULL),
coords AS (SELECT DISTINCT latitude, longitude FROM rows_),
{_nearest('coords', 100.0)},
j AS (SELECT r.service_postcode AS s, b.postcode AS p FROM rows_ r
      LEFT JOIN best b ON r.latitude = b.latitude AND r.longitude = b.longitude)
SELECT count(*) AS compared,
       count(*) FILTER (WHERE s IS NOT NULL AND p IS NOT NULL AND s = p) AS same_postcode,
       count(*) FILTER (WHERE s IS NOT NULL AND p IS NOT NULL AND s <> p) AS different_postcode,
       count(*) FILTER (WHERE s IS NOT NULL AND p IS NULL) AS service_only,
       count(*) FILTER (WHERE s IS NULL AND p IS NOT NULL) AS join_only,
       count(*) FILTER (WHERE s IS NULL AND p IS NULL) AS both_null
FROM j"""

LOOKUP_RETRY_WAITS_SQL = """WITH att AS (
  SELECT batch_id, attempt, min(attempted_at) AS attempted_at, max(elapsed_ms) AS elapsed_ms
  FROM (SELECT DISTINCT * FROM lookup_attempts) GROUP BY batch_id, attempt),
w AS (
  SELECT *, lag(attempted_at) OVER (PARTITION BY batch_id ORDER BY attempt) AS prev_at,
         lag(attempt) OVER (PARTITION BY batch_id ORDER BY attempt) AS prev_attempt
  FROM att)
SELECT batch_id, attempt,
       (epoch_us(attempted_at) - epoch_us(prev_at)) / 1e6 - coalesce(elapsed_ms, 0) / 1000.0 AS waited_s,
       pow(2.0, attempt - 2) AS expected_min_s,
       (epoch_us(attempted_at) - epoch_us(prev_at)) / 1e6 - coalesce(elapsed_ms, 0) / 1000.0 < pow(2.0, attempt - 2) AS too_fast
FROM w WHERE prev_attempt IS NOT NULL"""

DISTRICT_POSTCODE_USAGE_SQL = f"""WITH {_ENRICHED},
used AS (SELECT DISTINCT postcode FROM rg WHERE postcode IS NOT NULL)
SELECT g.country, g.admin_district, count(*) AS postcodes, count(u.postcode) AS used_postcodes,
       {_pct2('count(u.postcode)', 'count(*)')} AS pct_used
FROM gaz g LEFT JOIN used u ON g.postcode = u.postcode
GROUP BY g.country, g.admin_district"""

# ------------------------------------------------------------ streams

STREAM_ENRICH_POINTS_SQL = REVERSE_GEOCODE_POINTS_SQL
STREAM_QUALITY_STATS_SQL = QUALITY_STATS_SQL
STREAM_LOOKUP_LOG_ENRICHMENT_SQL = ENRICH_FROM_LOOKUP_LOG_SQL

STREAM_POSTCODE_HOURLY_COUNTS_SQL = f"""WITH {_ENRICHED}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at))) + INTERVAL 1 HOUR AS window_end,
       postcode, count(*) AS points
FROM rg
WHERE recorded_at IS NOT NULL AND postcode IS NOT NULL
  AND epoch_us(received_at) - epoch_us(recorded_at) <= 172800000000
GROUP BY ALL"""

RUN_ENRICHMENT_JOB_SQL = f"WITH {_ENRICHED} {_quality('rg')}"

EXPORT_ENRICHED_CSV_SQL = REVERSE_GEOCODE_POINTS_SQL
REPLACE_GEOCODED_TABLE_SQL = REVERSE_GEOCODE_POINTS_SQL
GENERATE_REPORTS_SQL = TOP_POSTCODES_SQL
RELOAD_REPORTS_SQL = TOP_POSTCODES_SQL


ENRICHMENT_DRIFT_SQL = f"""WITH {_ENRICHED},
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, source, count(*) AS valid_rows,
             count(postcode) AS matched_rows, 100.0 * count(postcode) / count(*) AS pct_matched
      FROM rg GROUP BY 1, 2)
SELECT *, lag(day) OVER w AS previous_day, pct_matched - lag(pct_matched) OVER w AS change
FROM d WINDOW w AS (PARTITION BY source ORDER BY day)"""

FEED_SKEW_REPORT_SQL = f"""WITH {_VALID},
k AS (SELECT 'device' AS dimension, device_id AS key FROM valid
      UNION ALL SELECT 'channel', source FROM valid
      UNION ALL SELECT 'cell', CAST(CAST(floor(latitude * 500) AS BIGINT) AS VARCHAR) || ',' ||
                               CAST(CAST(floor(longitude * 500) AS BIGINT) AS VARCHAR)
      FROM valid WHERE {_in_range('latitude', 'longitude')}),
c AS (SELECT dimension, key, count(*) AS points FROM k GROUP BY 1, 2)
SELECT *, median(points) OVER (PARTITION BY dimension) AS median_points,
       points / median(points) OVER (PARTITION BY dimension) AS ratio FROM c"""

LOOKUP_ANSWER_CACHE_SQL = f"""WITH {_ENRICH_LOG}
SELECT e.latitude + 0.0 AS latitude, e.longitude + 0.0 AS longitude, e.postcode, e.country, e.admin_district, e.nhs_ha,
       e.distance, e.batch_id, count(*) OVER (PARTITION BY e.latitude + 0.0, e.longitude + 0.0) AS answers
FROM enriched e JOIN req r ON e.batch_id = r.batch_id AND e.position = r.position
                          AND e.latitude = r.latitude AND e.longitude = r.longitude
JOIN lookup_batches b ON b.batch_id = e.batch_id
WHERE e.ok
QUALIFY row_number() OVER (PARTITION BY e.latitude + 0.0, e.longitude + 0.0
                           ORDER BY b.created_at DESC, e.batch_id DESC, e.position DESC) = 1"""

RUN_DAILY_ENRICHMENT_JOB_SQL = f"""WITH {_ENRICHED},
dated AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM rg)
{_quality('dated', 'day')}"""

REPAIR_ENRICHED_TABLE_SQL = f"""WITH {_GAZ},
coords AS (SELECT DISTINCT latitude, longitude FROM geocoded_points WHERE postcode IS NULL),
{_nearest('coords', 100.0)}
SELECT s.latitude, s.longitude, coalesce(s.postcode, b.postcode) AS postcode,
       CASE WHEN b.postcode IS NOT NULL THEN b.country ELSE coalesce(s.country, g.country) END AS country,
       CASE WHEN b.postcode IS NOT NULL THEN b.admin_district ELSE coalesce(s.admin_district, g.admin_district) END AS admin_district,
       CASE WHEN b.postcode IS NOT NULL THEN b.nhs_ha ELSE coalesce(s.nhs_ha, g.nhs_ha) END AS nhs_ha,
       CASE WHEN b.postcode IS NOT NULL THEN b.distance ELSE s.distance END AS distance
FROM geocoded_points s
LEFT JOIN best b ON s.postcode IS NULL AND s.latitude = b.latitude AND s.longitude = b.longitude
LEFT JOIN postcode_centroids g ON s.postcode = g.postcode"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(sql, str)}
