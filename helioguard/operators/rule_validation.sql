-- Status, severity and failure counts of every pending kept sample, derived
-- row by row: sanitised layout, last-writer rules, bindings, failures,
-- irradiance severity and waivers from in-force exclusions.
WITH cat AS (
  SELECT DISTINCT plant_id, CASE WHEN length(s3) > 63 THEN rtrim(substr(s3, 1, 63), '_') ELSE s3 END AS sensor
  FROM (SELECT plant_id, CASE WHEN regexp_matches(s2, '^[0-9]') THEN 'col_' || s2 ELSE s2 END AS s3
        FROM (SELECT plant_id,
                     CASE WHEN s1 = '' THEN 'col_raw_' || replace(substr(raw_name, 1, 10), ' ', '') ELSE s1 END AS s2
              FROM (SELECT plant_id, raw_name,
                           regexp_replace(regexp_replace(regexp_replace(
                             replace(replace(replace(replace(
                               strip_accents(regexp_replace(lower(raw_name), '\[.*?\]', '', 'g')),
                               '°', 'deg'), 'º', 'deg'), '²', '2'), '³', '3'),
                             '[^a-z0-9_]+', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS s1
                    FROM plant_sensors WHERE position >= 1)))),
entries AS (
  SELECT * FROM rule_entries
  WHERE column_pattern IS NOT NULL AND rule_type IN ('range', 'not_null', 'enum', 'NOT_POSITIVE_IN_RANGE')),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, column_pattern, rule_type
                                              ORDER BY version DESC, entry_no DESC) AS rn FROM entries)
  WHERE rn = 1),
rules AS (
  SELECT plant_id, column_pattern, rule_type, coalesce(is_active, true) AS is_active,
         CASE WHEN json_valid(rule_config) THEN TRY_CAST(json_extract_string(rule_config, '$.min') AS DECIMAL(26,13)) END AS min_value,
         CASE WHEN json_valid(rule_config) THEN TRY_CAST(json_extract_string(rule_config, '$.max') AS DECIMAL(26,13)) END AS max_value,
         CASE WHEN json_valid(rule_config) THEN TRY_CAST(json_extract(rule_config, '$.allowed_values') AS DECIMAL(26,13)[]) END AS allowed
  FROM last),
binds AS (
  SELECT r.*, c.sensor FROM rules r JOIN cat c USING (plant_id)
  WHERE r.is_active AND CASE WHEN contains(r.column_pattern, '*') OR contains(r.column_pattern, '^')
                             THEN regexp_matches(c.sensor, '(?i)' || lower(r.column_pattern))
                             ELSE contains(c.sensor, lower(r.column_pattern)) END),
kept AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, ts ORDER BY raw_id) AS rn FROM readings)
  WHERE rn = 1),
pending AS (
  SELECT * FROM kept WHERE plant_id IN (SELECT plant_id FROM rules WHERE is_active)),
narrow AS (
  SELECT raw_id, plant_id, ts, COLUMNS('^col_') FROM pending),
long AS (
  SELECT * FROM narrow UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('^col_')))),
ghi AS (
  SELECT c.plant_id, c.sensor FROM cat c JOIN plants p USING (plant_id)
  WHERE regexp_matches(c.sensor, '(?i)' || coalesce(p.ghi_pattern, 'ghi|horizontal'))),
sev AS (
  SELECT l.raw_id, count(l.value) AS n, sum(l.value) AS s
  FROM long l JOIN ghi g ON l.plant_id = g.plant_id AND l.sensor = g.sensor GROUP BY l.raw_id),
forms AS (
  SELECT plant_id, row_no,
         try_strptime(trim(marca_temporal), '%d/%m/%Y %H:%M:%S') AS form_timestamp,
         coalesce(try_strptime(trim(fecha_inicio) || ' ' || trim(hora_inicio), '%d/%m/%Y %H:%M:%S'),
                  try_strptime(trim(fecha_inicio) || ' ' || trim(hora_inicio), '%d/%m/%Y %H:%M')) AS s,
         coalesce(try_strptime(trim(fecha_fin) || ' ' || trim(hora_fin), '%d/%m/%Y %H:%M:%S'),
                  try_strptime(trim(fecha_fin) || ' ' || trim(hora_fin), '%d/%m/%Y %H:%M')) AS e,
         coalesce(TRY_CAST(trim(exclusion) AS INTEGER), 0) AS flag,
         list_filter(list_transform(string_split(variables, ','), lambda x: trim(x)), lambda x: x <> '') AS vars
  FROM (SELECT DISTINCT * FROM exclusion_forms)),
synced AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, form_timestamp ORDER BY row_no DESC) AS rn
                 FROM forms WHERE form_timestamp IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL)
  WHERE rn = 1),
waivers AS (
  SELECT plant_id, s, e,
         CASE WHEN length(v3) > 63 THEN rtrim(substr(v3, 1, 63), '_') ELSE v3 END AS v
  FROM (SELECT plant_id, s, e, CASE WHEN regexp_matches(v2, '^[0-9]') THEN 'col_' || v2 ELSE v2 END AS v3
        FROM (SELECT plant_id, s, e, CASE WHEN v1 = '' THEN 'col_raw_' || replace(substr(raw, 1, 10), ' ', '') ELSE v1 END AS v2
              FROM (SELECT plant_id, s, e, raw,
                           regexp_replace(regexp_replace(regexp_replace(
                             replace(replace(replace(replace(
                               strip_accents(regexp_replace(lower(raw), '\[.*?\]', '', 'g')),
                               '°', 'deg'), 'º', 'deg'), '²', '2'), '³', '3'),
                             '[^a-z0-9_]+', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS v1
                    FROM (SELECT plant_id, s, e, unnest(vars) AS raw FROM synced WHERE flag = 0))))),
keyed AS (
  SELECT plant_id, s, e,
         CASE WHEN regexp_matches(v, '^col_[0-9]+') THEN regexp_extract(v, '^(col_[0-9]+)', 1) ELSE lower(trim(v)) END AS k
  FROM waivers),
fails AS (
  SELECT l.raw_id, l.plant_id, l.ts, b.column_pattern, b.rule_type, b.sensor,
         EXISTS (SELECT 1 FROM keyed w
                 WHERE w.plant_id = l.plant_id AND l.ts BETWEEN w.s AND w.e
                   AND w.k = CASE WHEN regexp_matches(b.sensor, '^col_[0-9]+') THEN regexp_extract(b.sensor, '^(col_[0-9]+)', 1)
                                  ELSE b.sensor END) AS waived
  FROM long l JOIN binds b ON l.plant_id = b.plant_id AND l.sensor = b.sensor
  WHERE CASE b.rule_type
          WHEN 'range' THEN l.value IS NOT NULL AND ((b.min_value IS NOT NULL AND l.value < b.min_value)
                                                  OR (b.max_value IS NOT NULL AND l.value > b.max_value))
          WHEN 'not_null' THEN l.value IS NULL
          WHEN 'enum' THEN l.value IS NOT NULL AND (b.allowed IS NULL OR len(b.allowed) = 0
                                                    OR NOT list_contains(b.allowed, l.value))
          ELSE false END),
counts AS (
  SELECT raw_id, count(*) AS n, count(*) FILTER (WHERE waived) AS w FROM fails GROUP BY raw_id)
SELECT p.raw_id, p.plant_id, p.ts,
       CASE WHEN coalesce(c.n, 0) - coalesce(c.w, 0) > 0 THEN 'error' WHEN coalesce(c.n, 0) > 0 THEN 'waived' ELSE 'success' END AS status,
       CASE WHEN coalesce(v.n, 0) > 0 THEN CASE WHEN v.s > 50 * v.n THEN 'error' ELSE 'alarm' END
            WHEN hour(p.ts) BETWEEN 6 AND 17 THEN 'error' ELSE 'alarm' END AS severity,
       CAST(coalesce(c.n, 0) AS INTEGER) AS failures,
       CAST(coalesce(c.w, 0) AS INTEGER) AS waived_failures,
       CAST(coalesce(c.n, 0) - coalesce(c.w, 0) AS INTEGER) AS unwaived_failures
FROM pending p LEFT JOIN counts c USING (raw_id) LEFT JOIN sev v USING (raw_id)
