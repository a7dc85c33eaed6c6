-- The audit catalog: distinct listed names with description, destination and sensitivity.
WITH names AS (SELECT DISTINCT TABLA FROM (SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> '')),
rel AS (SELECT DISTINCT table_name FROM dict_constraints WHERE owner = 'EMPLEO' AND constraint_type IN ('P', 'R')),
sens AS (SELECT DISTINCT table_name FROM sensitive_names)
SELECT n.TABLA, 'Inventario tecnico de la tabla ' || n.TABLA AS descripcion,
       CASE WHEN r.table_name IS NOT NULL THEN 'POSTGRESQL' ELSE 'MONGODB' END AS destino_sugerido,
       s.table_name IS NOT NULL AS sensible
FROM names n LEFT JOIN rel r ON r.table_name = n.TABLA LEFT JOIN sens s ON s.table_name = n.TABLA
