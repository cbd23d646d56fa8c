"""Expected-result SQL (DuckDB dialect) for the cleaning queries.

Each constant states one query's result over the landed tables registered as
views under their own names; tests compare the Spark queries with it.
``processed_at`` is a run time, so queries that carry it have no constant
here and are compared on their other columns.
"""

SPEED_CATEGORY_EXPR = """CASE WHEN velocity IS NULL THEN 'UNKNOWN' WHEN velocity < 50 THEN 'SLOW'
  WHEN velocity < 200 THEN 'NORMAL' WHEN velocity < 350 THEN 'FAST' ELSE 'VERY_FAST' END"""

ALTITUDE_ZONE_EXPR = """CASE WHEN on_ground THEN 'GROUND' WHEN baro_altitude IS NULL THEN 'UNKNOWN'
  WHEN baro_altitude < 3000 THEN 'LOW' WHEN baro_altitude < 9000 THEN 'MEDIUM'
  WHEN baro_altitude < 12000 THEN 'HIGH' ELSE 'VERY_HIGH' END"""

REGION_EXPR = """CASE
  WHEN longitude BETWEEN -130 AND -60 AND latitude BETWEEN 10 AND 70 THEN 'NORTH_AMERICA'
  WHEN longitude BETWEEN -15 AND 45 AND latitude BETWEEN 35 AND 70 THEN 'EUROPE'
  WHEN longitude BETWEEN 60 AND 150 AND latitude BETWEEN -10 AND 55 THEN 'ASIA'
  WHEN longitude BETWEEN -80 AND -35 AND latitude BETWEEN -55 AND 15 THEN 'SOUTH_AMERICA'
  WHEN longitude BETWEEN -20 AND 55 AND latitude BETWEEN -35 AND 35 THEN 'AFRICA'
  WHEN longitude BETWEEN 110 AND 180 AND latitude BETWEEN -50 AND -10 THEN 'OCEANIA'
  ELSE 'OTHER' END"""

HOUR_EXPR = "CAST(floor(epoch(time_position) / 3600) AS BIGINT) % 24"
DAY_EXPR = "(CAST(floor(epoch(time_position) / 86400) AS BIGINT) + 4) % 7 + 1"

QUALITY_FLAG_EXPR = """CASE WHEN icao24 IS NULL OR origin_country IS NULL THEN 'INVALID'
  WHEN longitude IS NULL AND latitude IS NULL THEN 'NO_POSITION'
  WHEN velocity < 0 THEN 'INVALID_SPEED' ELSE 'VALID' END"""

VALIDITY_PREDICATE = """icao24 IS NOT NULL AND origin_country IS NOT NULL
  AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"""

RAW_COLUMNS_SQL = """icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
  baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk,
  ingestion_source, ingestion_timestamp"""

VALIDITY_FILTER = f"SELECT {RAW_COLUMNS_SQL} FROM flights_raw WHERE {VALIDITY_PREDICATE}"

SPEED_CATEGORY = f"SELECT velocity, {SPEED_CATEGORY_EXPR} AS speed_category FROM flights_raw"

ALTITUDE_ZONE = f"SELECT on_ground, baro_altitude, {ALTITUDE_ZONE_EXPR} AS altitude_zone FROM flights_raw"

GEOGRAPHIC_REGION = f"SELECT longitude, latitude, {REGION_EXPR} AS geographic_region FROM flights_raw"

TIME_FEATURES = f"SELECT time_position, {HOUR_EXPR} AS hour_of_day, {DAY_EXPR} AS day_of_week FROM flights_raw"

QUALITY_FLAG = f"""SELECT icao24, origin_country, longitude, latitude, velocity,
  {QUALITY_FLAG_EXPR} AS data_quality_flag FROM flights_raw"""

# Cleaned rows without processed_at, then the merge, as common table expressions.
CLEANED_CTE = f"""cleaned AS (
  SELECT {RAW_COLUMNS_SQL},
    {SPEED_CATEGORY_EXPR} AS speed_category,
    {ALTITUDE_ZONE_EXPR} AS altitude_zone,
    {REGION_EXPR} AS geographic_region,
    {HOUR_EXPR} AS hour_of_day,
    {DAY_EXPR} AS day_of_week,
    {QUALITY_FLAG_EXPR} AS data_quality_flag
  FROM flights_raw WHERE {VALIDITY_PREDICATE})"""

MERGED_CTE = f"""{CLEANED_CTE},
newest AS (
  SELECT icao24, time_position, ingestion_timestamp AS n_ts, callsign AS n_callsign,
         velocity AS n_velocity, baro_altitude AS n_baro
  FROM (SELECT *, row_number() OVER (PARTITION BY icao24, time_position
          ORDER BY ingestion_timestamp DESC NULLS LAST, last_contact DESC NULLS LAST,
                   callsign DESC NULLS LAST, velocity DESC NULLS LAST, baro_altitude DESC NULLS LAST) AS rn
        FROM cleaned WHERE icao24 IS NOT NULL AND time_position IS NOT NULL) ranked
  WHERE rn = 1),
merged AS (
  SELECT c.icao24,
    CASE WHEN c.ingestion_timestamp < n.n_ts THEN n.n_callsign ELSE c.callsign END AS callsign,
    c.origin_country, c.time_position, c.last_contact, c.longitude, c.latitude,
    CASE WHEN c.ingestion_timestamp < n.n_ts THEN n.n_baro ELSE c.baro_altitude END AS baro_altitude,
    c.on_ground,
    CASE WHEN c.ingestion_timestamp < n.n_ts THEN n.n_velocity ELSE c.velocity END AS velocity,
    c.true_track, c.vertical_rate, c.geo_altitude, c.squawk, c.ingestion_source,
    CASE WHEN c.ingestion_timestamp < n.n_ts THEN n.n_ts ELSE c.ingestion_timestamp END AS ingestion_timestamp,
    c.speed_category, c.altitude_zone, c.geographic_region, c.hour_of_day, c.day_of_week, c.data_quality_flag
  FROM cleaned c LEFT JOIN newest n ON c.icao24 = n.icao24 AND c.time_position = n.time_position),
airborne AS (SELECT * FROM merged WHERE on_ground = false AND data_quality_flag = 'VALID')"""


# The console profile's classes: no UNKNOWN branches and no INVALID_SPEED flag.
CONSOLE_SPEED_CATEGORY_EXPR = """CASE WHEN velocity < 50 THEN 'SLOW'
  WHEN velocity < 200 THEN 'NORMAL' WHEN velocity < 350 THEN 'FAST' ELSE 'VERY_FAST' END"""
CONSOLE_ALTITUDE_ZONE_EXPR = """CASE WHEN on_ground THEN 'GROUND'
  WHEN baro_altitude < 3000 THEN 'LOW' WHEN baro_altitude < 9000 THEN 'MEDIUM'
  WHEN baro_altitude < 12000 THEN 'HIGH' ELSE 'VERY_HIGH' END"""
CONSOLE_QUALITY_FLAG_EXPR = """CASE WHEN icao24 IS NULL OR origin_country IS NULL THEN 'INVALID'
  WHEN longitude IS NULL AND latitude IS NULL THEN 'NO_POSITION' ELSE 'VALID' END"""

# Results without their run-time column (processed_at).
CLEAN_FLIGHTS_BUT_STAMP = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

CLEAN_FLIGHTS_CONSOLE_BUT_STAMP = f"""SELECT {RAW_COLUMNS_SQL},
  {CONSOLE_SPEED_CATEGORY_EXPR} AS speed_category,
  {CONSOLE_ALTITUDE_ZONE_EXPR} AS altitude_zone,
  {REGION_EXPR} AS geographic_region,
  {HOUR_EXPR} AS hour_of_day,
  {DAY_EXPR} AS day_of_week,
  {CONSOLE_QUALITY_FLAG_EXPR} AS data_quality_flag
FROM flights_raw WHERE {VALIDITY_PREDICATE}"""

MERGE_REFRESH_BUT_STAMP = f"WITH {MERGED_CTE} SELECT * FROM merged"

AIRBORNE_VALID_BUT_STAMP = f"WITH {MERGED_CTE} SELECT * FROM airborne"

FEATURE_ROWS_BUT_STAMP = f"""WITH {MERGED_CTE}
SELECT * FROM airborne
WHERE velocity IS NOT NULL AND NOT isnan(velocity) AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
  AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate)"""

LATEST_PER_KEY_BUT_STAMP = f"""WITH {CLEANED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icao24, time_position ORDER BY
      ingestion_timestamp DESC NULLS LAST, last_contact DESC NULLS LAST, callsign DESC NULLS LAST,
      velocity DESC NULLS LAST, baro_altitude DESC NULLS LAST, icao24 DESC NULLS LAST,
      origin_country DESC NULLS LAST, time_position DESC NULLS LAST, longitude DESC NULLS LAST,
      latitude DESC NULLS LAST, on_ground DESC NULLS LAST, true_track DESC NULLS LAST,
      vertical_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST, squawk DESC NULLS LAST,
      ingestion_source DESC NULLS LAST) AS rn
  FROM cleaned)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""
