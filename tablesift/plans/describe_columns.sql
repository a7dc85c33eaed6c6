-- Declared columns of the audited owner's tables.
SELECT DISTINCT table_name AS TABLA, column_id, column_name AS COLUMNA, data_type AS TIPO_ORACLE,
       nullable AS NULLABLE_ORACLE
FROM dict_columns WHERE owner = 'EMPLEO'
