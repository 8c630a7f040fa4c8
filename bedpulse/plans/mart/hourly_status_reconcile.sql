WITH s AS (
    SELECT * FROM ($hourly_status_dedupe)
    WHERE stat_hour >= (SELECT date_trunc('hour', min(created_at)) FROM er_realtime)
)
SELECT coalesce(s.stat_hour, f.stat_hour) AS stat_hour, coalesce(s.region, f.region) AS region,
       CASE WHEN s.stat_hour IS NULL THEN 'missing'
            WHEN f.stat_hour IS NULL THEN 'unsupported'
            WHEN s.avg_beds IS NOT DISTINCT FROM f.avg_beds AND s.zero_count = f.zero_count
                 AND s.total_hospitals = f.total_hospitals AND s.saturation_pct = f.saturation_pct
            THEN 'equal'
            ELSE 'different' END AS status,
       s.total_hospitals AS stored_total, f.total_hospitals AS fresh_total,
       s.zero_count AS stored_zero, f.zero_count AS fresh_zero,
       s.avg_beds AS stored_avg, f.avg_beds AS fresh_avg
FROM s FULL JOIN ($hourly_status_backfill) f
    ON s.stat_hour = f.stat_hour AND s.region IS NOT DISTINCT FROM f.region
