WITH observed AS (
    SELECT date_trunc('hour', created_at) AS stat_hour, count(*) AS n FROM er_realtime GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(stat_hour), max(stat_hour), INTERVAL 1 HOUR)) AS stat_hour
    FROM observed
)
SELECT stat_hour, count(run_id) AS run_count,
       last(run_id ORDER BY started_at, run_id) AS last_run_id,
       coalesce(max(n), 0) AS observations,
       CASE count(run_id) WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS status
FROM calendar
LEFT JOIN observed USING (stat_hour)
LEFT JOIN ($aligned_ranges) ON stat_hour >= range_start AND stat_hour < range_end
GROUP BY 1
