"""Expected-result SQL (DuckDB dialect) for the deterministic streaming queries.

A stream run to completion over the landed messages equals a batch query
over them: each message id once, classified, decoded and aggregated.
Queries stamped with the consumer's clock have no constant here.
"""

from contrail.plans.cleaning_sql import (
    ALTITUDE_ZONE_EXPR,
    DAY_EXPR,
    HOUR_EXPR,
    QUALITY_FLAG_EXPR,
    REGION_EXPR,
    SPEED_CATEGORY_EXPR,
    VALIDITY_PREDICATE,
)
from contrail.plans.ingest_sql import _SAFE_BODY, record_columns

_REPORT_COLUMNS = """icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
  baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk"""

# Each message once, parsed and classified; one row per flight of non-empty flights arrays.
MESSAGES_CTE = f"""once AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
  FROM feed_messages GROUP BY message_id),
parsed AS (SELECT *, CASE WHEN json_valid(data) THEN data END AS doc FROM once),
shaped AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.flights') = 'ARRAY'
      THEN CAST(json_array_length(doc, '$.flights') AS BIGINT) ELSE 0 END AS n_flights
  FROM parsed),
flight_slots AS (SELECT message_id, publish_time, doc, unnest(range(n_flights)) AS i FROM shaped WHERE n_flights > 0),
flights AS (
  SELECT message_id, publish_time, CAST(i AS INTEGER) AS flight_index,
    json_extract(doc, '$.flights[' || i || ']') AS e FROM flight_slots),
flight_rows AS (
  SELECT message_id, publish_time, flight_index,
  {record_columns("e", with_ingestion=False)}
  FROM flights),
bad_messages AS (
  SELECT DISTINCT message_id FROM flight_rows WHERE icao24 IS NULL OR origin_country IS NULL),
classified AS (
  SELECT s.*, CASE
      WHEN NOT s.is_object THEN 'unparseable'
      WHEN s.n_flights > 0 AND s.message_id IN (SELECT message_id FROM bad_messages) THEN 'missing_required'
      WHEN s.n_flights > 0 THEN 'envelope'
      WHEN json_exists(s.doc, '$.icao24') AND NOT json_exists(s.doc, '$.flights') THEN 'flat'
      ELSE 'ignored' END AS kind
  FROM shaped s),
appended AS (
  SELECT r.* FROM flight_rows r JOIN classified c USING (message_id) WHERE c.kind = 'envelope')"""

STREAM_FAILURES = f"""WITH {MESSAGES_CTE}
SELECT message_id, publish_time, kind AS reason, data FROM classified
WHERE kind IN ('unparseable', 'missing_required')"""

STREAM_STATS = f"""WITH {MESSAGES_CTE}
SELECT count(*) AS messages_received,
  CAST(coalesce(sum(n_flights) FILTER (WHERE kind = 'envelope'), 0) AS BIGINT) AS records_written,
  count(*) FILTER (WHERE kind IN ('unparseable', 'missing_required')) AS errors,
  max(publish_time) AS last_publish_time
FROM classified"""

_FLAT_ROWS = f"""flat_rows AS (
  SELECT message_id,
  {record_columns("doc", with_ingestion=True)}
  FROM classified WHERE kind = 'flat')"""

FLAT_DECODE = f"""WITH {MESSAGES_CTE}, {_FLAT_ROWS}
SELECT * FROM flat_rows"""

STREAM_INGEST_FLAT = f"""WITH {MESSAGES_CTE}, {_FLAT_ROWS}
SELECT {_REPORT_COLUMNS}, ingestion_source, ingestion_timestamp FROM flat_rows
WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL AND ingestion_source IS NOT NULL
  AND ingestion_timestamp IS NOT NULL"""

STREAM_AIRBORNE_CTE = f"""streamed AS (
  SELECT *, {SPEED_CATEGORY_EXPR} AS speed_category, {ALTITUDE_ZONE_EXPR} AS altitude_zone,
    {REGION_EXPR} AS geographic_region, {HOUR_EXPR} AS hour_of_day, {DAY_EXPR} AS day_of_week,
    {QUALITY_FLAG_EXPR} AS data_quality_flag
  FROM appended WHERE {VALIDITY_PREDICATE}),
streamed_airborne AS (SELECT * FROM streamed WHERE on_ground = false AND data_quality_flag = 'VALID')"""

STREAM_HOURLY_TRAFFIC = f"""WITH {MESSAGES_CTE}, {STREAM_AIRBORNE_CTE}
SELECT hour_of_day, count(*) AS total_flights, round(avg(velocity) * 3.6, 1) AS avg_speed_kmh,
  round(avg(baro_altitude), 0) AS avg_altitude_m
FROM streamed_airborne WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day"""

STREAM_LATEST_POSITIONS = f"""WITH {MESSAGES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, publish_time DESC,
      CAST(message_id AS DECIMAL(38, 0)) DESC, flight_index DESC) AS rn
  FROM appended WHERE {VALIDITY_PREDICATE} AND time_position IS NOT NULL)
SELECT icao24, callsign, origin_country, time_position, longitude, latitude, baro_altitude, velocity,
  true_track, on_ground
FROM ranked WHERE rn = 1"""

STREAM_ANOMALY_SCORING = f"""WITH {MESSAGES_CTE},
model AS (
  SELECT centroid_id,
    max(center_value) FILTER (WHERE feature = 'velocity') AS c_v,
    max(center_value) FILTER (WHERE feature = 'baro_altitude') AS c_b,
    max(center_value) FILTER (WHERE feature = 'vertical_rate') AS c_r,
    max(feature_mean) FILTER (WHERE feature = 'velocity') AS m_v,
    max(feature_mean) FILTER (WHERE feature = 'baro_altitude') AS m_b,
    max(feature_mean) FILTER (WHERE feature = 'vertical_rate') AS m_r,
    max(feature_stddev) FILTER (WHERE feature = 'velocity') AS s_v,
    max(feature_stddev) FILTER (WHERE feature = 'baro_altitude') AS s_b,
    max(feature_stddev) FILTER (WHERE feature = 'vertical_rate') AS s_r
  FROM anomaly_model GROUP BY centroid_id),
kept AS (
  SELECT * FROM appended
  WHERE {VALIDITY_PREDICATE} AND on_ground = false AND velocity IS NOT NULL AND velocity >= 0
    AND baro_altitude IS NOT NULL AND vertical_rate IS NOT NULL),
dist AS (
  SELECT k.message_id, k.flight_index, m.centroid_id,
    sqrt(((k.velocity - m.m_v) / m.s_v - m.c_v) * ((k.velocity - m.m_v) / m.s_v - m.c_v)
       + ((k.baro_altitude - m.m_b) / m.s_b - m.c_b) * ((k.baro_altitude - m.m_b) / m.s_b - m.c_b)
       + ((k.vertical_rate - m.m_r) / m.s_r - m.c_r) * ((k.vertical_rate - m.m_r) / m.s_r - m.c_r)) AS distance
  FROM kept k CROSS JOIN model m),
nearest AS (
  SELECT message_id, flight_index, arg_min(centroid_id, (distance, centroid_id)) AS centroid_id,
    min(distance) AS anomaly_score
  FROM dist GROUP BY message_id, flight_index)
SELECT k.message_id, k.flight_index, k.icao24, k.time_position, k.velocity, k.baro_altitude, k.vertical_rate,
  n.centroid_id, n.anomaly_score
FROM kept k JOIN nearest n USING (message_id, flight_index)"""

SNAPSHOT_STREAM = f"""WITH parsed AS (SELECT landed_file, landed_at, {_SAFE_BODY} AS doc FROM snapshots)
SELECT landed_file, landed_at,
  CAST(trunc(CASE WHEN json_type(doc, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    THEN CAST(json_extract(doc, '$.time') AS DOUBLE) END) AS BIGINT) AS feed_time,
  CAST(json_array_length(doc, '$.states') AS INTEGER) AS state_count
FROM parsed
WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.states') = 'ARRAY' AND json_array_length(doc, '$.states') > 0"""



# Results without their run-time column (ingestion_timestamp).
STREAM_INGEST_BUT_STAMP = f"""WITH {MESSAGES_CTE}
SELECT {_REPORT_COLUMNS}, 'streaming' AS ingestion_source FROM appended"""

ENVELOPE_DECODE_BUT_STAMP = f"""WITH {MESSAGES_CTE}
SELECT r.message_id, r.flight_index, {", ".join("r." + c.strip() for c in _REPORT_COLUMNS.split(","))},
  'streaming' AS ingestion_source
FROM flight_rows r JOIN classified c USING (message_id) WHERE c.kind IN ('envelope', 'missing_required')"""
