WITH o AS (SELECT row_number() OVER () AS n, COLUMNS(*)::VARCHAR FROM oferentes),
v AS (SELECT row_number() OVER () AS n, COLUMNS(*)::VARCHAR FROM vacantes),
cells AS (
  SELECT 'OFERENTES' AS TABLA, n, COLUMNA, valor FROM o UNPIVOT INCLUDE NULLS (valor FOR COLUMNA IN (COLUMNS(* EXCLUDE n)))
  UNION ALL
  SELECT 'VACANTES', n, COLUMNA, valor FROM v UNPIVOT INCLUDE NULLS (valor FOR COLUMNA IN (COLUMNS(* EXCLUDE n)))),
d AS (
  SELECT table_name AS TABLA, column_name AS COLUMNA, bool_or(nullable = 'N') AS required,
         min(data_length) FILTER (WHERE upper(split_part(data_type, '(', 1)) IN ('VARCHAR2', 'NVARCHAR2', 'CHAR', 'NCHAR')
           AND column_name NOT IN ('ID_OFERENTE', 'ID_MUNICIPIO', 'FECHA_NACIMIENTO', 'FECHA_REGISTRO', 'FECHA_ACTUALIZACION',
             'ASPIRACION_SALARIAL', 'FOTO', 'ID_EMPRESA', 'CONSECUTIVO', 'CORREO_ID', 'SALARIO_OFRECIDO', 'NUM_PUESTOS',
             'FECHA_PUBLICACION', 'FECHA_CIERRE', 'DATA_ADJUNTA')) AS longest
  FROM dict_columns WHERE owner = 'EMPLEO' GROUP BY ALL),
keys AS (
  SELECT DISTINCT c.table_name AS TABLA, constraint_name, constraint_type, cc.column_name AS COLUMNA
  FROM dict_constraints c JOIN dict_cons_columns cc USING (owner, constraint_name)
  WHERE owner = 'EMPLEO' AND constraint_type IN ('P', 'U')),
usable AS (
  SELECT * FROM keys k WHERE NOT EXISTS (
    SELECT 1 FROM keys a WHERE a.TABLA = k.TABLA AND a.constraint_name = k.constraint_name
      AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.TABLA = a.TABLA AND c.COLUMNA = a.COLUMNA))),
row_keys AS (
  SELECT TABLA, constraint_name, constraint_type, n, list(valor ORDER BY COLUMNA) AS k, count(valor) = count(*) AS whole
  FROM usable JOIN cells USING (TABLA, COLUMNA) GROUP BY ALL),
counted AS (SELECT *, count(*) OVER (PARTITION BY TABLA, constraint_name, k) AS same FROM row_keys)
SELECT TABLA, 'NOT NULL' AS regla, COLUMNA AS objeto, count(*) FILTER (WHERE valor IS NULL) AS filas
FROM d JOIN cells USING (TABLA, COLUMNA) WHERE required GROUP BY ALL
UNION ALL
SELECT TABLA, 'LENGTH', COLUMNA, count(*) FILTER (WHERE strlen(valor) > longest)
FROM d JOIN cells USING (TABLA, COLUMNA) WHERE longest IS NOT NULL GROUP BY ALL
UNION ALL
SELECT TABLA, CASE constraint_type WHEN 'P' THEN 'PRIMARY KEY' ELSE 'UNIQUE' END, constraint_name,
       count(*) FILTER (WHERE CASE WHEN whole THEN same > 1 ELSE constraint_type = 'P' END)
FROM counted GROUP BY TABLA, constraint_type, constraint_name
