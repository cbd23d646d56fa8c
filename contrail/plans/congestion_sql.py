"""Expected-result SQL (DuckDB dialect) for the congestion analyses."""

from contrail.plans.cleaning_sql import MERGED_CTE, QUALITY_FLAG_EXPR, RAW_COLUMNS_SQL, VALIDITY_PREDICATE

_SPEED = "round(avg(velocity) * 3.6, 1)"
_ALT = "round(avg(baro_altitude), 0)"

TOP_COUNTRIES = f"""WITH {MERGED_CTE}
SELECT origin_country, count(*) AS total_flights, count(DISTINCT icao24) AS unique_aircraft,
  {_SPEED} AS avg_speed_kmh, {_ALT} AS avg_altitude_m
FROM airborne GROUP BY origin_country ORDER BY total_flights DESC, origin_country LIMIT 10"""

HOURLY_TRAFFIC = f"""WITH {MERGED_CTE}
SELECT hour_of_day, count(*) AS total_flights, count(DISTINCT origin_country) AS countries_represented,
  {_SPEED} AS avg_speed_kmh, {_ALT} AS avg_altitude_m
FROM airborne WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day ORDER BY hour_of_day"""

REGION_ALTITUDE = f"""WITH {MERGED_CTE}
SELECT geographic_region, altitude_zone, count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft,
  {_SPEED} AS avg_speed_kmh
FROM airborne GROUP BY geographic_region, altitude_zone"""

_LEVEL = """CASE WHEN count(*) > 500 THEN 'VERY_HIGH' WHEN count(*) > 200 THEN 'HIGH'
  WHEN count(*) > 50 THEN 'MEDIUM' ELSE 'LOW' END"""

ROUTE_CONGESTION = f"""WITH {MERGED_CTE}
SELECT origin_country, geographic_region, count(*) AS flight_count, {_SPEED} AS avg_speed_kmh,
  {_ALT} AS avg_altitude_m, {_LEVEL} AS congestion_level
FROM airborne GROUP BY origin_country, geographic_region
ORDER BY flight_count DESC, origin_country, geographic_region LIMIT 20"""

SPEED_DISTRIBUTION = f"""WITH {MERGED_CTE}
SELECT altitude_zone, speed_category, count(*) AS flight_count,
  round(min(velocity) * 3.6, 1) AS min_speed_kmh, round(max(velocity) * 3.6, 1) AS max_speed_kmh,
  {_SPEED} AS avg_speed_kmh
FROM airborne WHERE velocity IS NOT NULL GROUP BY altitude_zone, speed_category"""

REGION_TRAFFIC = f"""WITH {MERGED_CTE}
SELECT geographic_region, count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft
FROM airborne GROUP BY geographic_region"""

CONGESTION_BY_REGION_HOUR = f"""WITH {MERGED_CTE}
SELECT geographic_region, hour_of_day, count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft,
  {_SPEED} AS avg_speed_kmh, {_LEVEL} AS congestion_level
FROM airborne WHERE hour_of_day IS NOT NULL GROUP BY geographic_region, hour_of_day"""

ACTIVE_FLIGHTS = f"""WITH {MERGED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST,
      ingestion_timestamp DESC NULLS LAST, last_contact DESC NULLS LAST, callsign DESC NULLS LAST,
      velocity DESC NULLS LAST, baro_altitude DESC NULLS LAST, origin_country DESC NULLS LAST,
      longitude DESC NULLS LAST, latitude DESC NULLS LAST, on_ground DESC NULLS LAST,
      true_track DESC NULLS LAST, vertical_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST,
      squawk DESC NULLS LAST, ingestion_source DESC NULLS LAST) AS rn
  FROM merged WHERE data_quality_flag = 'VALID' AND time_position IS NOT NULL)
SELECT icao24, callsign, time_position, longitude, latitude, baro_altitude, velocity, true_track
FROM ranked WHERE rn = 1 AND on_ground = false"""

QUALITY_REPORT = f"""SELECT ingestion_source, {QUALITY_FLAG_EXPR} AS data_quality_flag, count(*) AS row_count,
  count(*) FILTER (WHERE {VALIDITY_PREDICATE}) AS kept_rows
FROM flights_raw GROUP BY 1, 2"""

DUPLICATE_REPORT = f"""WITH rows AS (SELECT {RAW_COLUMNS_SQL}, count(*) AS n FROM flights_raw GROUP BY ALL),
keys AS (
  SELECT icao24, time_position, sum(n) AS n, count(*) AS distinct_rows,
    count(DISTINCT (callsign, velocity, baro_altitude)) AS versions
  FROM rows GROUP BY icao24, time_position),
totals AS (
  SELECT CAST(sum(n) AS BIGINT) AS total_rows,
    CAST(sum(n - distinct_rows) AS BIGINT) AS identical_surplus,
    CAST(coalesce(sum(n) FILTER (WHERE icao24 IS NOT NULL AND time_position IS NOT NULL), 0) AS BIGINT) AS keyed_rows,
    count(*) FILTER (WHERE icao24 IS NOT NULL AND time_position IS NOT NULL) AS distinct_keys,
    count(*) FILTER (WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND versions > 1) AS conflicting_keys
  FROM keys)
SELECT total_rows, identical_surplus, keyed_rows, distinct_keys, keyed_rows - distinct_keys AS key_surplus,
  conflicting_keys FROM totals"""

EMERGENCY_SQUAWKS = f"""WITH {MERGED_CTE},
flagged AS (SELECT * FROM airborne WHERE squawk IN ('7500', '7600', '7700')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icao24, squawk ORDER BY time_position DESC NULLS LAST,
      ingestion_timestamp DESC NULLS LAST, last_contact DESC NULLS LAST, callsign DESC NULLS LAST,
      longitude DESC NULLS LAST, latitude DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY icao24, squawk) AS reports,
    min(time_position) OVER (PARTITION BY icao24, squawk) AS first_seen,
    max(time_position) OVER (PARTITION BY icao24, squawk) AS last_seen
  FROM flagged)
SELECT icao24, squawk,
  CASE squawk WHEN '7500' THEN 'HIJACK' WHEN '7600' THEN 'RADIO_FAILURE' ELSE 'EMERGENCY' END AS meaning,
  reports, first_seen, last_seen, callsign, longitude, latitude
FROM ranked WHERE rn = 1"""

INGESTION_LAG = """SELECT ingestion_source,
  CAST(to_timestamp(floor(epoch(ingestion_timestamp) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS load_day,
  count(*) AS reports,
  count(*) FILTER (WHERE (epoch_us(ingestion_timestamp) - epoch_us(last_contact)) / 1000000 > 3600) AS late_reports,
  round(avg((epoch_us(ingestion_timestamp) - epoch_us(last_contact)) / 1000000), 1) AS avg_lag_s,
  max((epoch_us(ingestion_timestamp) - epoch_us(last_contact)) / 1000000) AS max_lag_s
FROM flights_raw GROUP BY 1, 2"""

TRAFFIC_GRID = f"""WITH {MERGED_CTE}
SELECT CAST(floor(latitude) AS BIGINT) AS lat_cell, CAST(floor(longitude) AS BIGINT) AS lon_cell, hour_of_day,
  count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft
FROM airborne WHERE hour_of_day IS NOT NULL GROUP BY 1, 2, 3"""
