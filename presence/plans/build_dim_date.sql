-- Date dimension for 2026-01-01..2027-12-31.
SELECT CAST(d AS DATE) AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend,
       false AS is_holiday
FROM generate_series(DATE '2026-01-01', DATE '2027-12-31', INTERVAL 1 DAY) t(d)
