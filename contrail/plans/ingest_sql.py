r"""Expected-result SQL (DuckDB dialect) for decoding landed responses and archives.

JSON text is guarded with ``json_valid`` before any other JSON function, and
values are read only when their JSON type matches: a number where text is
expected reads as null, and so on.
"""

# Unicode white space plus U+001C-U+001F, stripped from callsign ends.
_SPACE = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _text(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def _number(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') IN {_NUMBER_TYPES} THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"


def _boolean(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN CAST(json_extract({doc}, '{path}') AS BOOLEAN) END"


def _epoch(doc: str, path: str) -> str:
    return f"to_timestamp({_number(doc, path)})"


def _callsign(expr: str) -> str:
    return f"coalesce(regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


# (name, reader) per state position, for states held as JSON arrays.
_STATE_FIELDS = [
    ("icao24", _text, 0),
    ("callsign", _text, 1),
    ("origin_country", _text, 2),
    ("time_position", _epoch, 3),
    ("last_contact", _epoch, 4),
    ("longitude", _number, 5),
    ("latitude", _number, 6),
    ("baro_altitude", _number, 7),
    ("on_ground", _boolean, 8),
    ("velocity", _number, 9),
    ("true_track", _number, 10),
    ("vertical_rate", _number, 11),
    ("geo_altitude", _number, 13),
    ("squawk", _text, 14),
]


def _state_columns(flat: bool = False) -> str:
    cols = []
    for name, read, pos in _STATE_FIELDS:
        expr = read("s", f"$[{pos}]")
        if name == "callsign":
            expr = _callsign(expr)
        elif flat and name in ("icao24", "origin_country", "squawk"):
            expr = f"coalesce({expr}, '')"
        cols.append(f"{expr} AS {name}")
    return ",\n  ".join(cols)


_SAFE_BODY = "CASE WHEN json_valid(body) THEN body END"

STATES_CTE = f"""parsed AS (
  SELECT landed_file, landed_at, {_SAFE_BODY} AS doc FROM snapshots),
objects AS (
  SELECT landed_file, json_extract(doc, '$.states') AS st FROM parsed WHERE json_type(doc) = 'OBJECT'),
arrays AS (SELECT landed_file, st FROM objects WHERE json_type(st) = 'ARRAY' AND json_array_length(st) > 0),
indexed AS (SELECT landed_file, st, unnest(range(CAST(json_array_length(st) AS BIGINT))) AS i FROM arrays),
states AS (
  SELECT landed_file, CAST(i AS INTEGER) AS state_index, json_extract(st, '$[' || i || ']') AS s FROM indexed),
usable AS (SELECT * FROM states WHERE json_type(s) = 'ARRAY' AND json_array_length(s) >= 17)"""

SNAPSHOT_SCAN = f"""WITH parsed AS (SELECT landed_file, landed_at, {_SAFE_BODY} AS doc FROM snapshots)
SELECT landed_file, landed_at,
  CASE WHEN json_type(doc) = 'OBJECT' THEN CAST(trunc({_number("doc", "$.time")}) AS BIGINT) END AS feed_time,
  CASE WHEN json_type(doc) = 'OBJECT' THEN CAST(CASE WHEN json_type(doc, '$.states') = 'ARRAY'
    THEN json_array_length(doc, '$.states') ELSE 0 END AS INTEGER) END AS state_count,
  coalesce(json_type(doc) <> 'OBJECT', true) AS is_corrupt
FROM parsed"""

STATES_EXPLODE = f"""WITH {STATES_CTE}
SELECT landed_file, state_index, CAST(json_array_length(s) AS INTEGER) AS element_count FROM usable"""

MALFORMED_STATES = f"""WITH {STATES_CTE}
SELECT landed_file, state_index,
  CASE WHEN json_type(s) = 'ARRAY' THEN CAST(json_array_length(s) AS INTEGER) END AS element_count
FROM states WHERE NOT (json_type(s) = 'ARRAY' AND json_array_length(s) >= 17)"""

STATES_DECODE = f"""WITH {STATES_CTE}
SELECT landed_file, state_index,
  {_state_columns()}
FROM usable"""

STATES_DECODE_FLAT = f"""WITH {STATES_CTE}
SELECT landed_file, state_index,
  {_state_columns(flat=True)}
FROM usable"""

RAW_APPEND = f"""WITH {STATES_CTE},
decoded AS (
  SELECT landed_file, {_text("s", "$[0]")} AS icao24, {_text("s", "$[2]")} AS origin_country FROM usable),
per_load AS (
  SELECT landed_file, count(*) AS decoded,
    count(*) FILTER (WHERE icao24 IS NULL OR origin_country IS NULL) AS violations
  FROM decoded GROUP BY landed_file)
SELECT s.landed_file,
  CAST(CASE WHEN coalesce(p.violations, 0) = 0 THEN coalesce(p.decoded, 0) ELSE 0 END AS BIGINT) AS row_count,
  coalesce(p.violations, 0) = 0 AS accepted
FROM snapshots s LEFT JOIN per_load p USING (landed_file)"""

# (name, reader) for report records held as JSON objects, by field name.
_RECORD_FIELDS = [
    ("icao24", _text),
    ("callsign", _text),
    ("origin_country", _text),
    ("time_position", _epoch),
    ("last_contact", _epoch),
    ("longitude", _number),
    ("latitude", _number),
    ("baro_altitude", _number),
    ("on_ground", _boolean),
    ("velocity", _number),
    ("true_track", _number),
    ("vertical_rate", _number),
    ("geo_altitude", _number),
    ("squawk", _text),
    ("ingestion_source", _text),
    ("ingestion_timestamp", lambda doc, path: f"TRY_CAST({_text(doc, path)} AS TIMESTAMPTZ)"),
]


def record_columns(doc: str, with_ingestion: bool = True) -> str:
    fields = _RECORD_FIELDS if with_ingestion else _RECORD_FIELDS[:14]
    return ",\n  ".join(f"{read(doc, '$.' + name)} AS {name}" for name, read in fields)


ARCHIVE_BACKFILL = f"""WITH parsed AS (
  SELECT path, CASE WHEN json_valid(content) THEN content END AS doc FROM archive_files),
arrays AS (SELECT path, doc FROM parsed WHERE json_type(doc) = 'ARRAY'),
indexed AS (SELECT path, doc, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS i FROM arrays),
elements AS (SELECT path, i, json_extract(doc, '$[' || i || ']') AS e FROM indexed),
records AS (SELECT path, i,
  {record_columns("e")}
  FROM elements),
failed AS (
  SELECT DISTINCT path FROM records
  WHERE icao24 IS NULL OR origin_country IS NULL OR ingestion_source IS NULL OR ingestion_timestamp IS NULL)
SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude,
  on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, ingestion_source, ingestion_timestamp
FROM records WHERE path NOT IN (SELECT path FROM failed)"""


# Results without their run-time column (ingestion_timestamp).
BATCH_INGEST_BUT_STAMP = f"""WITH {STATES_CTE},
decoded AS (SELECT landed_file, {_state_columns()} FROM usable),
failed AS (SELECT DISTINCT landed_file FROM decoded WHERE icao24 IS NULL OR origin_country IS NULL)
SELECT * EXCLUDE (landed_file), 'batch' AS ingestion_source FROM decoded
WHERE landed_file NOT IN (SELECT landed_file FROM failed)"""

INGESTION_STAMP_BUT_STAMP = f"""WITH {STATES_CTE}
SELECT landed_file, state_index, {_state_columns()}, 'batch' AS ingestion_source FROM usable"""
