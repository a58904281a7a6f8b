SELECT d::DATE AS day
FROM generate_series(DATE '2023-01-02', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
