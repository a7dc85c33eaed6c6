-- Job-seeker photos emptied, with a presence flag.
SELECT ID_OFERENTE, CAST(NULL AS BLOB) AS FOTO, FOTO IS NOT NULL AS FOTO_PRESENT FROM oferentes
