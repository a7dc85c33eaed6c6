-- Volume class of each table of the audited owner.
SELECT table_name AS TABLA, num_rows AS registros,
       CASE WHEN num_rows = 0 THEN 'VACIA' WHEN num_rows < 100 THEN 'POCOS_REGISTROS'
            WHEN num_rows > 1000000 THEN 'MASIVA' ELSE 'NORMAL' END AS clase
FROM (SELECT DISTINCT ON (table_name) * FROM table_stats WHERE owner = 'EMPLEO') WHERE num_rows IS NOT NULL
