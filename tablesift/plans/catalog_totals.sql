-- Totals of the catalog build, counting listed lines and distinct names.
WITH lines AS (SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> ''),
rel AS (SELECT DISTINCT table_name FROM dict_constraints WHERE owner = 'EMPLEO' AND constraint_type IN ('P', 'R')),
sens AS (SELECT DISTINCT table_name FROM sensitive_names),
l AS (SELECT l.TABLA, s.table_name IS NOT NULL AS sensible, r.table_name IS NOT NULL AS pg
      FROM lines l LEFT JOIN rel r ON r.table_name = l.TABLA LEFT JOIN sens s ON s.table_name = l.TABLA)
SELECT CAST(count(*) AS BIGINT) AS listed_names,
       CAST(count(DISTINCT TABLA) AS BIGINT) AS distinct_tables,
       CAST(count(*) FILTER (WHERE sensible) AS BIGINT) AS sensitive_listed,
       CAST(count(DISTINCT TABLA) FILTER (WHERE sensible) AS BIGINT) AS sensitive_tables,
       CAST(count(DISTINCT TABLA) FILTER (WHERE pg) AS BIGINT) AS postgres_tables,
       CAST(count(DISTINCT TABLA) FILTER (WHERE NOT pg) AS BIGINT) AS mongodb_tables
FROM l
