-- Reports written strictly before the cutoff.
SELECT DISTINCT report_id, TABLA, modo, written_at FROM report_summary
WHERE written_at < TIMESTAMP '2025-05-01 00:00:00'
