-- Report-calendar days by weekend flag.
SELECT CAST(dayofweek(d) IN (0, 6) AS INTEGER) AS is_weekend, count(*) AS days
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
GROUP BY 1
