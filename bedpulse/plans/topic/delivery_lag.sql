WITH lags AS (
    SELECT date_trunc('hour', logged_at + INTERVAL 9 HOUR) AS arrival_hour, region, event_time,
           (epoch_us(logged_at + INTERVAL 9 HOUR) - epoch_us(event_time)) / 1e6 AS lag
    FROM ($decoded_events)
), ranked AS (
    SELECT *, count(lag) OVER (cell ORDER BY lag) AS up_to, count(lag) OVER cell AS timed
    FROM lags
    WINDOW cell AS (PARTITION BY arrival_hour, region)
)
SELECT arrival_hour, region, count(*) AS record_count, count(*) - count(lag) AS untimed,
       count(*) FILTER (lag > 300) AS late,
       count(*) FILTER (date_trunc('hour', event_time) <> arrival_hour) AS other_hour,
       min(lag) FILTER (100 * up_to >= 50 * timed) AS median_lag,
       min(lag) FILTER (100 * up_to >= 95 * timed) AS p95_lag,
       max(lag) AS max_lag
FROM ranked
GROUP BY 1, 2
