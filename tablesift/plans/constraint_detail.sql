-- Per catalog table, the last column of each constraint kind, or N/A.
WITH names AS (SELECT DISTINCT TABLA FROM (SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> '')),
cc AS (SELECT DISTINCT c.owner, c.table_name, c.constraint_name, c.constraint_type, cc.column_name, cc.position
  FROM (SELECT DISTINCT owner, constraint_name, constraint_type, table_name FROM dict_constraints WHERE owner = 'EMPLEO') c
  JOIN (SELECT DISTINCT owner, constraint_name, column_name, position FROM dict_cons_columns WHERE owner = 'EMPLEO') cc
  ON c.owner = cc.owner AND c.constraint_name = cc.constraint_name),
ranked AS (SELECT table_name, constraint_type, column_name,
             row_number() OVER (PARTITION BY table_name, constraint_type
               ORDER BY constraint_name DESC, position DESC NULLS LAST, column_name DESC) AS rn
           FROM cc WHERE constraint_type IN ('P', 'R', 'U', 'C')),
last AS (SELECT table_name, constraint_type, column_name FROM ranked WHERE rn = 1)
SELECT coalesce(p.column_name, 'N/A') AS PK, coalesce(r.column_name, 'N/A') AS FK,
       coalesce(u.column_name, 'N/A') AS "UNIQUE", coalesce(c.column_name, 'N/A') AS "CHECK", n.TABLA
FROM names n
LEFT JOIN last p ON p.table_name = n.TABLA AND p.constraint_type = 'P'
LEFT JOIN last r ON r.table_name = n.TABLA AND r.constraint_type = 'R'
LEFT JOIN last u ON u.table_name = n.TABLA AND u.constraint_type = 'U'
LEFT JOIN last c ON c.table_name = n.TABLA AND c.constraint_type = 'C'
