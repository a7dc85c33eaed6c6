WITH versions AS (SELECT DISTINCT * FROM oferentes WHERE ID_OFERENTE IS NOT NULL),
newest AS (
  SELECT * FROM versions QUALIFY rank() OVER (
    PARTITION BY ID_OFERENTE ORDER BY FECHA_ACTUALIZACION DESC NULLS LAST, FECHA_REGISTRO DESC NULLS LAST) = 1)
SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY ID_OFERENTE) = 1
