-- MiB of every dictionary table from stored statistics.
SELECT owner, table_name,
       CAST(printf('%.2f', coalesce(avg_row_len, 0)::DOUBLE * coalesce(num_rows, 0)::DOUBLE / 1024 / 1024) AS DOUBLE) AS PESO_ESTIMADO_MB
FROM (SELECT DISTINCT ON (owner, table_name) * FROM table_stats)
