-- Each repeated job-seeker key: rows sharing it and distinct full-row versions.
SELECT ID_OFERENTE, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (
  SELECT ID_OFERENTE, count(*) AS n FROM oferentes
  GROUP BY ID_OFERENTE, TIPO_DOCUMENTO, NUMERO_DOCUMENTO, NOMBRES, APELLIDOS, CORREO_ELECTRONICO, EMAIL_ALTERNO,
           TELEFONO, ID_MUNICIPIO, FECHA_NACIMIENTO, FECHA_REGISTRO, FECHA_ACTUALIZACION, ASPIRACION_SALARIAL,
           ACEPTA_TERMINOS, ESTADO, URL_PERFIL, FAX, FOTO, OBSERVACIONES, HOJA_VIDA_XML
)
GROUP BY ID_OFERENTE HAVING sum(n) >= 2
