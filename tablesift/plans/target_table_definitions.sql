WITH names AS (SELECT DISTINCT TABLA FROM (SELECT line_no, TABLA FROM (
  SELECT line_no, regexp_replace(split_part(s, '|', 1), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS TABLA
  FROM (SELECT line_no, regexp_replace(value, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM table_listing)
  WHERE s <> '' AND NOT starts_with(s, '---') AND NOT starts_with(upper(s), 'TABLE_NAME')
) WHERE TABLA <> '')),
related AS (SELECT DISTINCT table_name AS TABLA FROM dict_constraints WHERE owner = 'EMPLEO' AND constraint_type IN ('P', 'R')),
d AS (
  SELECT table_name AS TABLA, column_name, min(column_id) AS id, arg_min(data_length, column_id) AS n,
         arg_min(nullable, column_id) AS nullable, upper(split_part(arg_min(data_type, column_id), '(', 1)) AS base
  FROM dict_columns WHERE owner = 'EMPLEO' GROUP BY ALL),
columns AS (
  SELECT TABLA, list(column_name) AS names, string_agg(
    '"' || replace(column_name, '"', '""') || '" ' || CASE
      WHEN base IN ('NUMBER', 'FLOAT', 'BINARY_FLOAT', 'BINARY_DOUBLE') THEN 'NUMERIC'
      WHEN base = 'INTEGER' THEN 'BIGINT'
      WHEN base IN ('CHAR', 'NCHAR') THEN 'CHAR(' || n::BIGINT || ')'
      WHEN base IN ('CLOB', 'NCLOB', 'LONG') THEN 'TEXT'
      WHEN base IN ('DATE', 'TIMESTAMP') THEN 'TIMESTAMP'
      WHEN base IN ('BLOB', 'RAW') THEN 'BYTEA'
      ELSE 'VARCHAR' END || CASE nullable WHEN 'N' THEN ' NOT NULL' ELSE '' END, ', ' ORDER BY id) AS items
  FROM d GROUP BY TABLA),
cons AS (
  SELECT DISTINCT dict_constraints.table_name AS TABLA, constraint_type AS kind, constraint_name AS name, position, column_name
  FROM dict_constraints JOIN dict_cons_columns USING (owner, constraint_name)
  WHERE owner = 'EMPLEO' AND constraint_type IN ('P', 'U')),
keys AS (
  SELECT TABLA, kind, CASE kind WHEN 'U' THEN name ELSE '' END AS name, list(column_name) AS names,
         string_agg('"' || replace(column_name, '"', '""') || '"', ', ' ORDER BY cons.name, position NULLS FIRST, column_name) AS items
  FROM cons GROUP BY ALL),
usable AS (
  SELECT TABLA, string_agg(CASE kind WHEN 'P' THEN ', PRIMARY KEY (' ELSE ', UNIQUE (' END || k.items || ')', '' ORDER BY kind, name) AS items
  FROM keys k JOIN columns c USING (TABLA) WHERE list_has_all(c.names, k.names) GROUP BY TABLA)
SELECT TABLA, 'CREATE TABLE "' || replace(TABLA, '"', '""') || '" (' || c.items || coalesce(u.items, '') || ')' AS definicion
FROM columns c JOIN related USING (TABLA) LEFT JOIN usable u USING (TABLA)
WHERE TABLA IN (SELECT TABLA FROM names)
