"""Check SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each statement reads the catalog export tables as views of the same names and
returns the same columns as the report of that name; tests compare the two. The
statements restate the rules independently of the Spark code: the file job's file
selection, literal splitting, null markers and the legacy 31-bit hash.
"""

from __future__ import annotations

# DuckDB macros for the legacy 31-bit string hash (MurmurHash3 x86_32 over UTF-16
# code units, seed 0xF7CA7FD2, negative results folded with -(h + 1)).
MURMUR31_MACROS = r"""
CREATE OR REPLACE MACRO m31_u32(x) AS (x::HUGEINT & 4294967295::HUGEINT);
CREATE OR REPLACE MACRO m31_rotl(x, r) AS m31_u32((x << r) | (x >> (32 - r)));
CREATE OR REPLACE MACRO m31_scramble(k) AS m31_u32(m31_rotl(m31_u32(k * 3432918353::HUGEINT), 15) * 461845907::HUGEINT);
CREATE OR REPLACE MACRO m31_units(str) AS flatten(list_transform(list_filter(string_split(str, ''), lambda c: c <> ''), lambda c:
    CASE WHEN unicode(c) > 65535
         THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
         ELSE [unicode(c)] END));
CREATE OR REPLACE MACRO m31_fmix(h) AS (
    SELECT m31_u32(xor(h3, h3 >> 16)) FROM (
      SELECT m31_u32(xor(h2, h2 >> 13) * 3266489909::HUGEINT) AS h3 FROM (
        SELECT m31_u32(xor(h, h >> 16) * 2246822507::HUGEINT) AS h2)));
CREATE OR REPLACE MACRO m31_of_units(u) AS (
    SELECT CASE WHEN fh >= 2147483648 THEN -(fh - 4294967296 + 1) ELSE fh END FROM (
      SELECT m31_fmix(xor(
        CASE WHEN len(u) % 2 = 1 THEN xor(body, m31_scramble(u[len(u)])) ELSE body END, len(u)::HUGEINT)) AS fh FROM (
        SELECT list_reduce(
            list_prepend(4157243346::HUGEINT,
              list_transform(range(0, (len(u) // 2)::BIGINT), lambda i: (u[2 * i + 1]::HUGEINT << 16) + u[2 * i + 2]::HUGEINT)),
            lambda h, k: m31_u32(m31_rotl(xor(h, m31_scramble(k)), 13) * 5 + 3864292196::HUGEINT)) AS body)));
CREATE OR REPLACE MACRO murmur31(str) AS m31_of_units(m31_units(str))::BIGINT;
"""

# Catalog with storage kind, effective delimiter and ordered partition keys; and the
# files the file job reads, with their partition values.
CATALOG_CTES = r"""
cols AS (SELECT DISTINCT ON (table_id, position) * FROM hive_columns),
tbl AS (
  SELECT t.*,
    CASE WHEN t.input_format LIKE '%Lzo%' THEN 'lzo' WHEN t.input_format LIKE '%Parquet%' THEN 'parquet' ELSE 'text' END AS kind,
    t.serde LIKE '%LazySimpleSerDe%' AS is_text,
    coalesce(t.field_delim, chr(1)) AS delim,
    coalesce((SELECT list(c.col_name ORDER BY c.position) FROM cols c WHERE c.table_id = t.table_id AND c.is_partition), []::VARCHAR[]) AS keys,
    (SELECT count(*) FROM cols c WHERE c.table_id = t.table_id AND NOT c.is_partition) AS n_columns
  FROM hive_tables t),
cand AS (
  SELECT f.*, t.keys, string_split(substr(f.path, length(t.location) + 2), '/') AS parts
  FROM storage_files f JOIN tbl t USING (table_id)
  WHERE t.kind = 'lzo' AND starts_with(f.path, t.location || '/') AND f.path LIKE '%.lzo'),
files_read AS (
  SELECT file_id, table_id, path, size_bytes, modified_at,
    list_transform(range(1, len(keys) + 1), lambda i:
      CASE WHEN substr(parts[i], length(keys[i]) + 2) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
           ELSE url_decode(replace(substr(parts[i], length(keys[i]) + 2), '+', '%2B')) END) AS part_values,
    regexp_extract(path, '^(.*)/[^/]*$', 1) AS part_dir
  FROM cand
  WHERE len(parts) = len(keys) + 1
    AND len(list_filter(range(1, len(keys) + 1), lambda i: NOT starts_with(parts[i], keys[i] || '='))) = 0),
file_lines AS (SELECT file_id, count(*) AS n_lines FROM text_lines GROUP BY file_id),
read_lines AS (
  SELECT l.*, t.delim, t.n_columns, string_split(l.line, t.delim) AS fields
  FROM text_lines l JOIN files_read USING (file_id) JOIN tbl t ON t.table_id = l.table_id)
"""


def _with(body: str) -> str:
    return "WITH " + CATALOG_CTES + body


MURMUR31_HASH_SQL = MURMUR31_MACROS + "SELECT line_id, murmur31(line)::INTEGER AS h FROM text_lines"

SPLIT_FIELDS_SQL = _with("""
SELECT l.line_id, string_split(l.line, t.delim) AS fields, len(string_split(l.line, t.delim))::INTEGER AS n_fields
FROM text_lines l JOIN tbl t USING (table_id)""")

NORMALIZE_NULLS_SQL = _with("""
SELECT line_id, list_transform(f, lambda x: CASE WHEN x IN ('', '\\N') THEN NULL ELSE x END) AS fields,
       len(list_filter(f, lambda x: x IN ('', '\\N')))::INTEGER AS n_null
FROM (SELECT l.line_id, string_split(l.line, t.delim) AS f FROM text_lines l JOIN tbl t USING (table_id))""")

MAP_COLUMN_TYPES_SQL = _with("""
SELECT c.table_id, c.position, c.col_name, c.data_type AS hive_type,
  CASE WHEN s = 'timestamp' THEN 'timestamp_ntz'
       WHEN s = 'string' OR regexp_matches(s, '^(var)?char\\(\\d+\\)$') THEN 'string' ELSE s END AS spark_type,
  NOT (s LIKE 'array<%' OR s LIKE 'map<%' OR s LIKE 'struct<%') AS file_job_ok
FROM (SELECT *, lower(replace(data_type, ' ', '')) AS s FROM cols) c
JOIN tbl t ON t.table_id = c.table_id WHERE t.is_text""")

SOURCE_TABLE_INVENTORY_SQL = _with("""
SELECT t.db_name, t.table_name, t.kind, CASE WHEN t.kind = 'parquet' THEN NULL ELSE t.delim END AS delimiter,
  t.n_columns::INTEGER AS n_columns, t.keys AS partition_keys, len(t.bucket_cols) > 0 AS bucketed,
  coalesce(r.n_files, 0)::BIGINT AS n_files, coalesce(r.bytes, 0)::BIGINT AS bytes, coalesce(r.n_lines, 0)::BIGINT AS n_lines
FROM tbl t LEFT JOIN (
  SELECT table_id, count(*) AS n_files, sum(size_bytes) AS bytes, sum(coalesce(n_lines, 0)) AS n_lines
  FROM files_read LEFT JOIN file_lines USING (file_id) GROUP BY table_id) r USING (table_id)""")

INPUT_FILE_REPORT_SQL = _with("""
SELECT t.db_name, t.table_name,
  count(*) FILTER (WHERE r.file_id IS NOT NULL)::BIGINT AS files_read,
  count(*) FILTER (WHERE r.file_id IS NOT NULL AND f.size_bytes = 0)::BIGINT AS zero_byte,
  coalesce(sum(fl.n_lines) FILTER (WHERE r.file_id IS NOT NULL), 0)::BIGINT AS lines_read,
  count(f.file_id) FILTER (WHERE r.file_id IS NULL)::BIGINT AS files_skipped,
  coalesce(sum(fl.n_lines) FILTER (WHERE r.file_id IS NULL), 0)::BIGINT AS lines_skipped,
  count(*) FILTER (WHERE r.file_id IS NOT NULL) > 0 AS readable
FROM tbl t LEFT JOIN storage_files f ON f.table_id = t.table_id
LEFT JOIN files_read r ON r.file_id = f.file_id LEFT JOIN file_lines fl ON fl.file_id = f.file_id
WHERE t.kind = 'lzo' GROUP BY t.db_name, t.table_name""")

FIELD_COUNT_PROFILE_SQL = _with("""
SELECT t.db_name, t.table_name, len(fields)::INTEGER AS n_fields, l.n_columns::INTEGER AS n_columns,
  count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE len(list_filter(fields[l.n_columns + 1:], lambda x: x NOT IN ('', '\\N'))) > 0)::BIGINT AS n_lines_extra_nonnull
FROM read_lines l JOIN tbl t USING (table_id) GROUP BY ALL""")

NULL_MARKER_PROFILE_SQL = _with("""
, dc AS (SELECT c.table_id, c.position, c.col_name, lower(replace(c.data_type, ' ', '')) AS s
         FROM cols c JOIN tbl t USING (table_id) WHERE t.kind = 'lzo' AND NOT c.is_partition),
dcn AS (SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY position) AS pos FROM dc)
SELECT t.db_name, t.table_name, d.col_name,
  count(l.line_id) FILTER (WHERE l.fields[d.pos] = '\\N')::BIGINT AS n_backslash_n,
  count(l.line_id) FILTER (WHERE l.fields[d.pos] = '')::BIGINT AS n_empty,
  count(l.line_id) FILTER (WHERE len(l.fields) < d.pos)::BIGINT AS n_absent,
  CASE WHEN d.s = 'string' OR regexp_matches(d.s, '^(var)?char\\(\\d+\\)$')
       THEN count(l.line_id) FILTER (WHERE l.fields[d.pos] = '') ELSE 0 END::BIGINT AS empty_kept_by_table_job
FROM dcn d JOIN tbl t USING (table_id) LEFT JOIN read_lines l ON l.table_id = d.table_id
GROUP BY t.db_name, t.table_name, d.col_name, d.s""")

RAW_TEXT_CHECKSUM_SQL = MURMUR31_MACROS + _with("""
, h AS (SELECT table_id, file_id,
          murmur31(array_to_string(list_filter(fields, lambda x: x NOT IN ('', '\\N')), ',')) AS h FROM read_lines)
SELECT t.db_name, t.table_name, coalesce(x.line_count, 0)::BIGINT AS line_count, coalesce(x.hash_sum, 0)::BIGINT AS hash_sum
FROM tbl t JOIN (SELECT DISTINCT table_id FROM files_read) r USING (table_id)
LEFT JOIN (SELECT table_id, count(*) AS line_count, sum(h) AS hash_sum FROM h GROUP BY table_id) x USING (table_id)""")

RAW_CHECKSUM_PER_FILE_SQL = MURMUR31_MACROS + _with("""
, h AS (SELECT file_id,
          murmur31(array_to_string(list_filter(fields, lambda x: x NOT IN ('', '\\N')), ',')) AS h FROM read_lines)
SELECT r.file_id, r.table_id, coalesce(x.line_count, 0)::BIGINT AS line_count, coalesce(x.hash_sum, 0)::BIGINT AS hash_sum
FROM files_read r LEFT JOIN (SELECT file_id, count(*) AS line_count, sum(h) AS hash_sum FROM h GROUP BY file_id) x USING (file_id)""")

READ_PARTITION_VALUES_SQL = _with("""
SELECT r.file_id, r.table_id, r.part_values,
  EXISTS (SELECT 1 FROM hive_partitions p WHERE p.table_id = r.table_id AND p.location = r.part_dir) AS registered
FROM files_read r JOIN tbl t USING (table_id) WHERE len(t.keys) > 0""")

PARTITION_ROW_COUNTS_SQL = _with("""
SELECT t.db_name, t.table_name, any_value(r.part_values) AS part_values,
  bool_or(EXISTS (SELECT 1 FROM hive_partitions p WHERE p.table_id = r.table_id AND p.location = r.part_dir)) AS registered,
  count(*)::BIGINT AS n_files, coalesce(sum(fl.n_lines), 0)::BIGINT AS n_lines
FROM files_read r JOIN tbl t USING (table_id) LEFT JOIN file_lines fl USING (file_id)
WHERE len(t.keys) > 0 GROUP BY t.db_name, t.table_name, r.part_dir""")

PARTITION_REGISTRY_DRIFT_SQL = _with("""
, pt AS (SELECT table_id FROM tbl WHERE is_text AND len(keys) > 0),
dirs AS (SELECT DISTINCT r.table_id, r.part_dir AS location FROM files_read r JOIN pt USING (table_id)),
reg AS (SELECT DISTINCT p.table_id, p.location FROM hive_partitions p JOIN pt USING (table_id))
SELECT table_id, location, 'unregistered' AS kind FROM (SELECT * FROM dirs EXCEPT SELECT * FROM reg)
UNION ALL
SELECT table_id, location, 'empty' AS kind FROM (SELECT * FROM reg EXCEPT SELECT * FROM dirs)""")

DETECT_TARGET_COLLISIONS_SQL = _with("""
, txt AS (SELECT db_name || '.' || table_name AS src, '/warehouse/parquet/' || table_name || '_snappy' AS location
          FROM tbl WHERE is_text)
SELECT location, count(*)::INTEGER AS n_sources, list_sort(list(src)) AS sources FROM txt GROUP BY location HAVING count(*) >= 2
UNION ALL
SELECT NULL AS location, 1 AS n_sources, [src] AS sources FROM txt
WHERE src || '_snappy' IN (SELECT db_name || '.' || table_name FROM hive_tables)""")

_REQUESTS_CTE = """
, req AS (SELECT DISTINCT ON (request_id) *, lower(trim(db_name, ' ')) AS db, lower(trim(table_name, ' ')) AS tab
          FROM migration_requests),
deliveries AS (SELECT request_id, count(*) AS n FROM migration_requests GROUP BY request_id)
"""

PLAN_TARGET_LOCATIONS_SQL = _with(_REQUESTS_CTE + """
, k AS (SELECT r.request_id, r.db, r.tab, r.dest,
          EXISTS (SELECT 1 FROM hive_tables h WHERE h.db_name = r.db AND h.table_name = r.tab) AS known FROM req r),
p AS (SELECT *, CASE WHEN known THEN db || '.' || tab || '_snappy' END AS target,
        CASE WHEN known THEN (CASE WHEN dest LIKE '%/' THEN dest[1:-2] ELSE dest END) || '/' || tab || '_snappy' END AS location
      FROM k)
SELECT p.request_id, p.db, p.tab AS "table", p.known, p.target, p.location,
  coalesce(EXISTS (SELECT 1 FROM p q WHERE q.known AND p.known AND q.location = p.location
                   AND (q.db <> p.db OR q.tab <> p.tab)), false) AS collides
FROM p""")

VALIDATE_MIGRATION_REQUESTS_SQL = _with(_REQUESTS_CTE + """
, j AS (SELECT r.*, d.n AS deliveries, h.location AS loc, h.field_delim AS fd, h.table_id IS NOT NULL AS known,
          row_number() OVER (PARTITION BY r.db, r.tab ORDER BY r.requested_at, r.request_id) AS seq
        FROM req r JOIN deliveries d USING (request_id)
        LEFT JOIN hive_tables h ON h.db_name = r.db AND h.table_name = r.tab)
SELECT request_id, list_sort(list_filter([
    CASE WHEN deliveries > 1 THEN 'redelivered' END,
    CASE WHEN db <> db_name OR tab <> table_name THEN 'untidy_name' END,
    CASE WHEN NOT known THEN 'unknown_table' END,
    CASE WHEN seq > 1 THEN 'repeat' END,
    CASE WHEN job = 'files' AND known AND coalesce((CASE WHEN input_path LIKE '%/' THEN input_path[1:-2] ELSE input_path END) <> loc, true)
         THEN 'path_mismatch' END,
    CASE WHEN job = 'files' AND known AND coalesce(delimiter, ',') <> coalesce(fd, chr(1)) THEN 'delimiter_mismatch' END,
    CASE WHEN job = 'table' AND input_path IS NOT NULL THEN 'input_path_given' END], lambda x: x IS NOT NULL)) AS problems
FROM j""")

FILES_CHANGED_AFTER_REQUEST_SQL = _with(_REQUESTS_CTE + """
, last AS (SELECT r.db, r.tab, max(r.requested_at) AS last_request FROM req r GROUP BY r.db, r.tab)
SELECT t.db_name, t.table_name, l.last_request, count(*)::BIGINT AS n_files, max(f.modified_at) AS last_modified
FROM last l JOIN tbl t ON t.db_name = l.db AND t.table_name = l.tab
JOIN files_read f ON f.table_id = t.table_id AND f.modified_at > l.last_request
GROUP BY t.db_name, t.table_name, l.last_request""")

# The first ten rows of ops.sensor_samples as the table job reads it (files directly in
# the location, .lzo only; '\N' and '' are NULL for these non-text columns; values are
# trimmed of spaces and must match the integer or decimal/scientific form).
PREVIEW_SENSOR_SAMPLES_SQL = _with(r"""
, src AS (
  SELECT string_split(l.line, t.delim) AS f FROM text_lines l
  JOIN storage_files sf ON sf.file_id = l.file_id
  JOIN tbl t ON t.table_id = l.table_id
  WHERE t.db_name = 'ops' AND t.table_name = 'sensor_samples'
    AND regexp_extract(sf.path, '^(.*)/[^/]*$', 1) = t.location AND sf.path LIKE '%.lzo'),
v AS (SELECT list_transform(f, lambda x: CASE WHEN x IN ('', '\N') THEN NULL ELSE trim(x, ' ') END) AS f FROM src)
SELECT
  CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS device_id,
  CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS sample_seq,
  CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[3] AS FLOAT) END AS temp_c,
  CASE WHEN regexp_matches(f[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[4] AS FLOAT) END AS humidity,
  CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS SMALLINT) END AS battery
FROM v
ORDER BY sample_seq NULLS LAST, device_id NULLS LAST, temp_c NULLS LAST, humidity NULLS LAST, battery NULLS LAST
LIMIT 10""")

# weblogs.app_events as the table job reads it: .lzo files directly in registered
# partition locations only; '\N' is NULL everywhere, '' is NULL except in text columns;
# non-text values are trimmed and must parse; varchar(12) keeps its first 12 characters;
# dt comes from the partition's registered value.
SCAN_APP_EVENTS_SQL = _with(r"""
, parts AS (
  SELECT p.location, CASE WHEN p.part_values[1] = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE p.part_values[1] END AS dt
  FROM hive_partitions p JOIN tbl t USING (table_id)
  WHERE t.db_name = 'weblogs' AND t.table_name = 'app_events'),
src AS (
  SELECT string_split(l.line, t.delim) AS f, parts.dt FROM text_lines l
  JOIN storage_files sf ON sf.file_id = l.file_id
  JOIN tbl t ON t.table_id = l.table_id
  JOIN parts ON parts.location = regexp_extract(sf.path, '^(.*)/[^/]*$', 1)
  WHERE t.db_name = 'weblogs' AND t.table_name = 'app_events' AND sf.path LIKE '%.lzo'),
v AS (SELECT list_transform(f, lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS f, dt FROM src)
SELECT
  CASE WHEN regexp_matches(trim(f[1], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS event_id,
  CASE WHEN regexp_matches(trim(f[2], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS user_id,
  f[3] AS event_name,
  f[4] AS payload,
  CASE WHEN regexp_matches(trim(f[5], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
       THEN TRY_CAST(trim(f[5], ' ') AS TIMESTAMP) END AS client_ts,
  CASE WHEN regexp_matches(trim(f[6], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
       THEN TRY_CAST(trim(f[6], ' ') AS TIMESTAMP) END AS server_ts,
  substr(f[7], 1, 12) AS app_version,
  dt
FROM v""")

# ops.meter_reads typed leniently as the file job reads it: every .lzo file in a
# dt=... directory, registered or not; '' and '\N' are NULL; non-text values trimmed and
# NULL unless they parse; varchar(8) longer than 8 characters is NULL; dt from the
# directory name.
LENIENT_METER_READS_SQL = _with(r"""
, src AS (
  SELECT list_transform(l.fields, lambda x: CASE WHEN x IN ('', '\N') THEN NULL ELSE x END) AS f, r.part_values
  FROM read_lines l JOIN files_read r USING (file_id) JOIN tbl t ON t.table_id = l.table_id
  WHERE t.db_name = 'ops' AND t.table_name = 'meter_reads')
SELECT
  CASE WHEN regexp_matches(trim(f[1], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS meter_id,
  CASE WHEN regexp_matches(trim(f[2], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
       THEN TRY_CAST(trim(f[2], ' ') AS TIMESTAMP) END AS read_at,
  CASE WHEN regexp_matches(trim(f[3], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS kwh,
  CASE WHEN regexp_matches(trim(f[4], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(f[4], ' ') AS FLOAT) END AS voltage,
  f[5] AS status,
  CASE WHEN length(f[6]) <= 8 THEN f[6] END AS site_code,
  part_values[1] AS dt
FROM src""")

# weblogs.web_hits typed by the file job's rules (the table holds no malformed value,
# so strict typing returns exactly these rows).
STRICT_WEB_HITS_SQL = _with(r"""
, src AS (
  SELECT list_transform(l.fields, lambda x: CASE WHEN x IN ('', '\N') THEN NULL ELSE x END) AS f
  FROM read_lines l JOIN tbl t ON t.table_id = l.table_id
  WHERE t.db_name = 'weblogs' AND t.table_name = 'web_hits')
SELECT
  CASE WHEN regexp_matches(trim(f[1], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS hit_id,
  f[2] AS session_id,
  f[3] AS url_path,
  CASE WHEN regexp_matches(trim(f[4], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[4], ' ') AS SMALLINT) END AS status_code,
  CASE WHEN regexp_matches(trim(f[5], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END AS bytes_sent,
  CASE WHEN regexp_matches(trim(f[6], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[6], ' ') AS INTEGER) END AS latency_ms,
  f[7] AS user_agent,
  f[8] AS referrer,
  CASE WHEN regexp_matches(trim(f[9], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
       THEN TRY_CAST(trim(f[9], ' ') AS TIMESTAMP) END AS hit_time
FROM src""")

# Files the table job reads for unpartitioned text tables and registered partitions.
TABLE_JOB_CTES = r"""
, tj_files AS (
  SELECT sf.file_id, sf.table_id, NULL AS part_value_1, NULL AS part_value_2
  FROM storage_files sf JOIN tbl t USING (table_id)
  WHERE t.is_text AND len(t.keys) = 0 AND regexp_extract(sf.path, '^(.*)/[^/]*$', 1) = t.location
    AND ((t.kind = 'lzo' AND sf.path LIKE '%.lzo')
         OR (t.kind = 'text' AND NOT regexp_matches(regexp_extract(sf.path, '([^/]*)$', 1), '^[_.]')))
  UNION ALL
  SELECT sf.file_id, sf.table_id,
    CASE WHEN p.part_values[1] = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE p.part_values[1] END,
    CASE WHEN p.part_values[2] = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE p.part_values[2] END
  FROM storage_files sf JOIN tbl t USING (table_id)
  JOIN hive_partitions p ON p.table_id = sf.table_id AND p.location = regexp_extract(sf.path, '^(.*)/[^/]*$', 1)
  WHERE t.is_text AND len(t.keys) > 0 AND sf.path LIKE '%.lzo'),
tj_lines AS (
  SELECT l.*, f.part_value_1, f.part_value_2, string_split(l.line, t.delim) AS fields
  FROM text_lines l JOIN tj_files f USING (file_id) JOIN tbl t ON t.table_id = l.table_id)
"""

MIGRATE_TABLE_SQL = _with(TABLE_JOB_CTES + r"""
SELECT 'ops.sensor_samples_snappy' AS target, '/warehouse/parquet/sensor_samples_snappy' AS location,
  count(*)::BIGINT AS source_rows, count(*)::BIGINT AS target_rows, true AS matches, 'migrated' AS status
FROM tj_lines l JOIN tbl t ON t.table_id = l.table_id
WHERE t.db_name = 'ops' AND t.table_name = 'sensor_samples'""")

MIGRATE_LZO_FILES_SQL = _with(r"""
SELECT 'weblogs.web_hits_snappy' AS target, '/warehouse/parquet/web_hits_snappy' AS location,
  (SELECT count(*) FROM files_read r JOIN tbl t USING (table_id) WHERE t.db_name = 'weblogs' AND t.table_name = 'web_hits')::BIGINT AS files_read,
  count(*)::BIGINT AS source_rows, count(*)::BIGINT AS target_rows, true AS matches, 'migrated' AS status
FROM read_lines l JOIN tbl t ON t.table_id = l.table_id
WHERE t.db_name = 'weblogs' AND t.table_name = 'web_hits'""")

MIGRATE_LZO_FILES_PARTITIONED_SQL = _with(r"""
SELECT TRY_CAST(r.part_values[1] AS INTEGER) AS year, r.part_values[2] AS month, count(*)::BIGINT AS row_count
FROM text_lines l JOIN files_read r USING (file_id) JOIN tbl t ON t.table_id = r.table_id
WHERE t.db_name = 'archive' AND t.table_name = 'card_payments_2025'
GROUP BY ALL""")

WRITE_PARTITIONED_TABLE_SQL = _with(TABLE_JOB_CTES + r"""
SELECT TRY_CAST(part_value_1 AS INTEGER) AS year, part_value_2 AS month, count(*)::BIGINT AS row_count
FROM tj_lines l JOIN tbl t ON t.table_id = l.table_id
WHERE t.db_name = 'finance' AND t.table_name = 'card_payments'
GROUP BY ALL""")

MIGRATE_PARTITIONED_TABLE_SQL = _with(TABLE_JOB_CTES + r"""
SELECT 'dt=' || coalesce(replace(replace(replace(replace(replace(part_value_1, '%', '%25'), '/', '%2F'), '=', '%3D'),
                                           '#', '%23'), ':', '%3A'), '__HIVE_DEFAULT_PARTITION__') AS dir,
  count(*)::BIGINT AS row_count
FROM tj_lines l JOIN tbl t ON t.table_id = l.table_id
WHERE t.db_name = 'weblogs' AND t.table_name = 'app_events'
GROUP BY ALL""")

MIGRATE_BUCKETED_TABLE_SQL = _with(TABLE_JOB_CTES + r"""
SELECT CASE WHEN regexp_matches(trim(fields[1], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fields[1], ' ') AS BIGINT) END AS shipment_id,
  count(*)::BIGINT AS n
FROM tj_lines l JOIN tbl t ON t.table_id = l.table_id
WHERE t.db_name = 'ops' AND t.table_name = 'shipments'
GROUP BY ALL""")

# Which copy damage each checksum notices does not depend on the data.
CHECKSUM_BLIND_SPOTS_SQL = """
SELECT * FROM (VALUES ('reordered', true, true), ('null_swap', true, false), ('comma_shift', true, false),
                      ('dropped', false, false), ('duplicated', false, false), ('edited', false, false))
  AS v(kind, murmur_equal, xxh64_equal)"""

ORACLE_SQL: dict[str, str] = {
    "migrate_table": MIGRATE_TABLE_SQL,
    "migrate_lzo_files": MIGRATE_LZO_FILES_SQL,
    "migrate_lzo_files_partitioned": MIGRATE_LZO_FILES_PARTITIONED_SQL,
    "write_partitioned_table": WRITE_PARTITIONED_TABLE_SQL,
    "migrate_partitioned_table": MIGRATE_PARTITIONED_TABLE_SQL,
    "migrate_bucketed_table": MIGRATE_BUCKETED_TABLE_SQL,
    "checksum_blind_spots": CHECKSUM_BLIND_SPOTS_SQL,
    "apply_table_schema": STRICT_WEB_HITS_SQL,
    "apply_table_schema_lenient": LENIENT_METER_READS_SQL,
    "scan_table": SCAN_APP_EVENTS_SQL,
    "preview_table": PREVIEW_SENSOR_SAMPLES_SQL,
    "murmur31_hash": MURMUR31_HASH_SQL,
    "split_fields": SPLIT_FIELDS_SQL,
    "normalize_nulls": NORMALIZE_NULLS_SQL,
    "map_column_types": MAP_COLUMN_TYPES_SQL,
    "source_table_inventory": SOURCE_TABLE_INVENTORY_SQL,
    "input_file_report": INPUT_FILE_REPORT_SQL,
    "field_count_profile": FIELD_COUNT_PROFILE_SQL,
    "null_marker_profile": NULL_MARKER_PROFILE_SQL,
    "raw_text_checksum": RAW_TEXT_CHECKSUM_SQL,
    "raw_checksum_per_file": RAW_CHECKSUM_PER_FILE_SQL,
    "read_partition_values": READ_PARTITION_VALUES_SQL,
    "partition_row_counts": PARTITION_ROW_COUNTS_SQL,
    "partition_registry_drift": PARTITION_REGISTRY_DRIFT_SQL,
    "detect_target_collisions": DETECT_TARGET_COLLISIONS_SQL,
    "plan_target_locations": PLAN_TARGET_LOCATIONS_SQL,
    "validate_migration_requests": VALIDATE_MIGRATION_REQUESTS_SQL,
    "files_changed_after_request": FILES_CHANGED_AFTER_REQUEST_SQL,
}
