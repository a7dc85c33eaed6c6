SELECT run_id, TABLA, estado, CASE WHEN estado = 'ERROR' THEN mensaje END AS mensaje,
       count(*) OVER (PARTITION BY run_id, TABLA) AS intentos
FROM (SELECT DISTINCT ON (status_id) * FROM report_status)
QUALIFY row_number() OVER (PARTITION BY run_id, TABLA ORDER BY written_at DESC, status_id DESC) = 1
