-- Job-seeker dates as fixed-format text.
SELECT ID_OFERENTE, strftime(FECHA_NACIMIENTO, '%Y-%m-%d %H:%M:%S') AS FECHA_NACIMIENTO, strftime(FECHA_REGISTRO, '%Y-%m-%d %H:%M:%S') AS FECHA_REGISTRO, strftime(FECHA_ACTUALIZACION, '%Y-%m-%d %H:%M:%S') AS FECHA_ACTUALIZACION FROM oferentes
