-- Job-seeker rows registered in April 2025.
SELECT * FROM oferentes WHERE FECHA_REGISTRO >= TIMESTAMP '2025-04-01 00:00:00' AND FECHA_REGISTRO < TIMESTAMP '2025-05-01 00:00:00'
