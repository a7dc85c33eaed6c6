-- Every catalog table with its declared primary key columns in position order.
WITH names AS (SELECT DISTINCT TABLA FROM (SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> '')),
cc AS (SELECT DISTINCT c.owner, c.table_name, c.constraint_name, c.constraint_type, cc.column_name, cc.position
  FROM (SELECT DISTINCT owner, constraint_name, constraint_type, table_name FROM dict_constraints WHERE owner = 'EMPLEO') c
  JOIN (SELECT DISTINCT owner, constraint_name, column_name, position FROM dict_cons_columns WHERE owner = 'EMPLEO') cc
  ON c.owner = cc.owner AND c.constraint_name = cc.constraint_name),
pk AS (SELECT table_name, list(column_name ORDER BY constraint_name, position NULLS FIRST, column_name) AS pk_columns
       FROM cc WHERE constraint_type = 'P' GROUP BY table_name)
SELECT n.TABLA, pk.pk_columns FROM names n LEFT JOIN pk ON pk.table_name = n.TABLA
