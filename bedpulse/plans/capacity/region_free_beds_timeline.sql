WITH ticks AS (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, created_at), held_until,
                                     INTERVAL 5 MINUTE)) AS tick_at
    FROM ($held_readings)
)
SELECT tick_at, region, count(*) AS hospitals, count(*) FILTER (hvec <= 0) AS saturated_hospitals,
       sum(if(hvec > 0, hvec, 0))::BIGINT AS free_beds,
       (-sum(if(hvec < 0, hvec, 0)))::BIGINT AS overflow
FROM ticks
WHERE tick_at >= created_at AND tick_at < held_until
GROUP BY 1, 2
