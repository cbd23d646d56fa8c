"""Expected-result SQL (DuckDB dialect) for scoring with the stored anomaly model."""

from contrail.plans.cleaning_sql import MERGED_CTE

_MODEL = """model AS (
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
  FROM anomaly_model GROUP BY centroid_id)"""

SCORED_CTE = f"""{MERGED_CTE},
{_MODEL},
feat AS (
  SELECT row_number() OVER () AS rid, *
  FROM airborne
  WHERE velocity IS NOT NULL AND NOT isnan(velocity) AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
    AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate)),
dist AS (
  SELECT f.rid, m.centroid_id,
    sqrt(((f.velocity - m.m_v) / m.s_v - m.c_v) * ((f.velocity - m.m_v) / m.s_v - m.c_v)
       + ((f.baro_altitude - m.m_b) / m.s_b - m.c_b) * ((f.baro_altitude - m.m_b) / m.s_b - m.c_b)
       + ((f.vertical_rate - m.m_r) / m.s_r - m.c_r) * ((f.vertical_rate - m.m_r) / m.s_r - m.c_r)) AS distance
  FROM feat f CROSS JOIN model m),
ranked AS (
  SELECT rid, list({{'centroid_id': centroid_id, 'distance': distance}} ORDER BY distance, centroid_id) AS nearest
  FROM dist GROUP BY rid),
scored AS (
  SELECT f.*, r.nearest AS nearest_centroids_distance, r.nearest[1].centroid_id AS centroid_id,
    r.nearest[1].distance AS anomaly_score
  FROM feat f JOIN ranked r USING (rid))"""

_ZERO_SAFE = "CASE WHEN {x} = 0 THEN 0.0 ELSE {x} END"

KMEANS_PREDICT = f"""WITH {SCORED_CTE}
SELECT icao24, callsign, origin_country, velocity, baro_altitude, vertical_rate, geographic_region,
  centroid_id, nearest_centroids_distance FROM scored"""

TOP_ANOMALIES = f"""WITH {SCORED_CTE}
SELECT icao24, callsign, origin_country, velocity, baro_altitude, vertical_rate, geographic_region,
  centroid_id AS predicted_cluster_id, round(anomaly_score, 4) AS anomaly_score
FROM scored
ORDER BY anomaly_score DESC, icao24, callsign, origin_country, velocity, baro_altitude, vertical_rate,
  geographic_region
LIMIT 50"""

CLUSTER_SUMMARY = f"""WITH {SCORED_CTE}
SELECT centroid_id AS cluster, count(*) AS flight_count, round(avg(velocity) * 3.6, 1) AS avg_speed_kmh,
  {_ZERO_SAFE.format(x="round(avg(baro_altitude), 0)")} AS avg_altitude_m,
  {_ZERO_SAFE.format(x="round(avg(vertical_rate), 2)")} AS avg_vertical_rate,
  {_ZERO_SAFE.format(x="round(avg(anomaly_score), 4)")} AS avg_anomaly_score
FROM scored GROUP BY centroid_id"""

SPEED_ALTITUDE_CLUSTERS = f"""WITH {SCORED_CTE}
SELECT centroid_id AS cluster, CAST(25 * floor(velocity / 25) AS BIGINT) AS speed_bin,
  CAST(1000 * floor(baro_altitude / 1000) AS BIGINT) AS altitude_bin, count(*) AS flight_count
FROM scored GROUP BY 1, 2, 3"""

REGION_ANOMALY_SUMMARY = f"""WITH {SCORED_CTE}
SELECT geographic_region, count(*) AS flight_count,
  {_ZERO_SAFE.format(x="round(avg(anomaly_score), 4)")} AS avg_anomaly_score,
  {_ZERO_SAFE.format(x="round(max(anomaly_score), 4)")} AS max_anomaly_score
FROM scored GROUP BY geographic_region"""

KMEANS_CENTROIDS = f"""SELECT CAST(centroid_id AS BIGINT) AS centroid_id, feature,
  {_ZERO_SAFE.format(x="round(feature_mean + center_value * feature_stddev, 2)")} AS center_value
FROM (SELECT DISTINCT * FROM anomaly_model)"""

STANDARDIZE_FEATURES = f"""WITH {MERGED_CTE},
feat AS (
  SELECT * FROM airborne
  WHERE velocity IS NOT NULL AND NOT isnan(velocity) AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
    AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate))
SELECT 'velocity' AS feature, avg(velocity) AS feature_mean, stddev_samp(velocity) AS feature_stddev FROM feat
UNION ALL SELECT 'baro_altitude', avg(baro_altitude), stddev_samp(baro_altitude) FROM feat
UNION ALL SELECT 'vertical_rate', avg(vertical_rate), stddev_samp(vertical_rate) FROM feat"""

KMEANS_EVALUATE = f"""WITH {SCORED_CTE},
per AS (SELECT centroid_id, avg(anomaly_score) AS s FROM scored GROUP BY centroid_id),
centers AS (SELECT * FROM model WHERE centroid_id IN (SELECT centroid_id FROM per)),
worst AS (
  SELECT a.centroid_id, max((pa.s + pb.s) / sqrt((a.c_v - b.c_v) * (a.c_v - b.c_v)
      + (a.c_b - b.c_b) * (a.c_b - b.c_b) + (a.c_r - b.c_r) * (a.c_r - b.c_r))) AS r
  FROM centers a JOIN centers b ON a.centroid_id <> b.centroid_id
  JOIN per pa ON pa.centroid_id = a.centroid_id JOIN per pb ON pb.centroid_id = b.centroid_id
  GROUP BY a.centroid_id)
SELECT (SELECT avg(anomaly_score * anomaly_score) FROM scored) AS mean_squared_distance,
  (SELECT CASE WHEN count(*) >= 2 THEN avg(r) END FROM worst) AS davies_bouldin_index"""
