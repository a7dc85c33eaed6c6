SELECT c.PK, c.FK, c."UNIQUE", c."CHECK", s.TABLA, s.report_id
FROM (SELECT DISTINCT report_id, TABLA, written_at FROM report_summary) s
JOIN (SELECT DISTINCT * FROM report_constraints) c USING (report_id)
WHERE s.written_at < TIMESTAMP '2025-05-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY s.TABLA ORDER BY s.written_at DESC, s.report_id DESC) = 1
