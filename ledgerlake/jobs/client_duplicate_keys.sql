-- Repeated client version keys.
SELECT client_rk, effective_from_date, count(*) AS row_count FROM client GROUP BY ALL HAVING count(*) > 1
