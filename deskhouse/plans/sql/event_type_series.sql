WITH occurrences AS (SELECT ts::DATE AS day, event_type AS segment FROM events WHERE ts IS NOT NULL),
series_days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM occurrences
)
SELECT * RENAME (day AS event_date, segment AS event_type, n AS event_count)
FROM ${series_features}
