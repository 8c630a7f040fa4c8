SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - back * INTERVAL 5 MINUTE AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, region,
       count(*) AS observations, count(*) FILTER (hvec <= 0) AS saturated,
       100 * saturated / observations AS saturation_pct, avg(hvec) AS avg_beds, min(hvec) AS min_hvec
FROM (SELECT event_time, region, hvec, unnest(range(12)) AS back FROM ($usable_events))
GROUP BY 1, 3
