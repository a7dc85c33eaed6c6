-- Estimated size of catalog tables per suggested destination.
WITH names AS (SELECT DISTINCT TABLA FROM (SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> '')),
rel AS (SELECT DISTINCT table_name FROM dict_constraints WHERE owner = 'EMPLEO' AND constraint_type IN ('P', 'R')),
st AS (SELECT DISTINCT ON (table_name) table_name, num_rows, avg_row_len FROM table_stats WHERE owner = 'EMPLEO'),
c AS (SELECT n.TABLA, CASE WHEN r.table_name IS NOT NULL THEN 'POSTGRESQL' ELSE 'MONGODB' END AS d,
             CAST(printf('%.2f', coalesce(st.avg_row_len, 0)::DOUBLE * coalesce(st.num_rows, 0)::DOUBLE / 1024 / 1024) AS DOUBLE) AS mb,
             coalesce(st.num_rows, 0) AS num_rows
      FROM names n LEFT JOIN rel r ON r.table_name = n.TABLA LEFT JOIN st ON st.table_name = n.TABLA)
SELECT d AS destino_sugerido, CAST(count(*) AS BIGINT) AS tables, sum(mb) AS PESO_ESTIMADO_MB,
       CAST(sum(num_rows) AS BIGINT) AS filas
FROM c GROUP BY d
