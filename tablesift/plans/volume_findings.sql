-- The empty, massive and few-rows lists.
SELECT CASE clase WHEN 'VACIA' THEN 'TABLAS_VACIAS' WHEN 'MASIVA' THEN 'TABLAS_MASIVAS' ELSE 'TABLAS_POCOS_REGISTROS' END AS lista,
       TABLA AS nombre, registros
FROM (SELECT table_name AS TABLA, num_rows AS registros,
       CASE WHEN num_rows = 0 THEN 'VACIA' WHEN num_rows < 100 THEN 'POCOS_REGISTROS'
            WHEN num_rows > 1000000 THEN 'MASIVA' ELSE 'NORMAL' END AS clase
FROM (SELECT DISTINCT ON (table_name) * FROM table_stats WHERE owner = 'EMPLEO') WHERE num_rows IS NOT NULL) WHERE clase <> 'NORMAL'
