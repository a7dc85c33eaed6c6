-- Target types for every declared column from its declared base type.
SELECT owner, table_name, column_id, column_name, data_type,
  CASE upper(split_part(data_type, '(', 1))
  WHEN 'NUMBER' THEN 'NUMERIC' WHEN 'INTEGER' THEN 'BIGINT' WHEN 'FLOAT' THEN 'NUMERIC'
  WHEN 'BINARY_FLOAT' THEN 'NUMERIC' WHEN 'BINARY_DOUBLE' THEN 'NUMERIC' WHEN 'VARCHAR2' THEN 'VARCHAR'
  WHEN 'NVARCHAR2' THEN 'VARCHAR' WHEN 'CHAR' THEN 'CHAR' WHEN 'NCHAR' THEN 'CHAR' WHEN 'CLOB' THEN 'TEXT'
  WHEN 'NCLOB' THEN 'TEXT' WHEN 'LONG' THEN 'TEXT' WHEN 'DATE' THEN 'TIMESTAMP' WHEN 'TIMESTAMP' THEN 'TIMESTAMP'
  WHEN 'BLOB' THEN 'BYTEA' WHEN 'RAW' THEN 'BYTEA' ELSE 'VARCHAR' END AS SUGERENCIA_POSTGRES,
  CASE upper(split_part(data_type, '(', 1))
  WHEN 'NUMBER' THEN 'NumberLong / Decimal128' WHEN 'INTEGER' THEN 'NumberLong' WHEN 'FLOAT' THEN 'Decimal128'
  WHEN 'BINARY_FLOAT' THEN 'Decimal128' WHEN 'BINARY_DOUBLE' THEN 'Decimal128' WHEN 'VARCHAR2' THEN 'String'
  WHEN 'NVARCHAR2' THEN 'String' WHEN 'CHAR' THEN 'String' WHEN 'NCHAR' THEN 'String' WHEN 'CLOB' THEN 'String'
  WHEN 'NCLOB' THEN 'String' WHEN 'LONG' THEN 'String' WHEN 'DATE' THEN 'ISODate' WHEN 'TIMESTAMP' THEN 'ISODate'
  WHEN 'BLOB' THEN 'BinData' WHEN 'RAW' THEN 'BinData' ELSE 'String' END AS SUGERENCIA_MONGODB
FROM (SELECT DISTINCT owner, table_name, column_id, column_name, data_type FROM dict_columns)
