-- Heavy columns by name, and tables whose every column is heavy.
WITH d AS (
  SELECT DISTINCT owner, table_name, column_name FROM dict_columns
), h AS (
  SELECT owner, table_name, column_name,
         regexp_matches(upper(column_name), 'DESCRIPCION|COMENTARIO|OBSERVACION|XML|DATA|IMG|FILE') AS heavy
  FROM d
)
SELECT owner, table_name, column_name, heavy, bool_and(heavy) OVER (PARTITION BY owner, table_name) AS no_column_left
FROM h
