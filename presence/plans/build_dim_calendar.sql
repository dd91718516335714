-- Report calendar for 2024-01-01..2025-12-31.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name, CAST(dayofweek(d) IN (0, 6) AS INTEGER) AS is_weekend
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
