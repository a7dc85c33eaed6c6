WITH l AS (
  SELECT file, line_no, value, try_strptime(left(value, 23), '%Y-%m-%d %H:%M:%S,%g') AS t,
         regexp_extract(value, 'PROCESANDO [0-9]+/[0-9]+: (.+)$', 1) AS p FROM run_log),
runs AS (
  SELECT file, min(t) AS inicio, max(t) AS fin, bool_or(contains(value, 'RESUMEN FINAL: Pipeline completado')) AS completo
  FROM l GROUP BY file),
starts AS (
  SELECT file, line_no, t, trim(p, E' \t\r\n') AS nombre, lead(line_no) OVER w AS next_line, lead(t) OVER w AS next_t
  FROM l WHERE p <> '' WINDOW w AS (PARTITION BY file ORDER BY line_no)),
blocks AS (
  SELECT s.*, date_diff('microsecond', t, CASE WHEN next_line IS NULL THEN fin ELSE next_t END) / 1e6 AS seconds,
         EXISTS (SELECT 1 FROM l WHERE l.file = s.file AND l.line_no >= s.line_no AND l.line_no < coalesce(next_line, 1e18)
                 AND contains(value, '[ERROR]')) AS failed
  FROM starts s JOIN runs USING (file))
SELECT file, any_value(inicio) AS inicio, any_value(fin) AS fin, count(b.line_no) AS tablas,
       count(*) FILTER (WHERE failed) AS errores, any_value(completo) AS completo,
       first(nombre ORDER BY seconds DESC, line_no) FILTER (WHERE seconds IS NOT NULL) AS tabla_lenta, max(seconds) AS segundos_lenta
FROM runs r LEFT JOIN blocks b USING (file) GROUP BY file
