-- Declared columns and tables per owner and base type.
SELECT owner, upper(split_part(data_type, '(', 1)) AS base_type, CAST(count(*) AS BIGINT) AS columns,
       CAST(count(DISTINCT table_name) AS BIGINT) AS tables
FROM (SELECT DISTINCT owner, table_name, column_id, data_type FROM dict_columns)
GROUP BY 1, 2
