SELECT date_trunc('hour', created_at) AS stat_hour, region, $mart_figures,
       count(DISTINCT nullif(hpid, '')) AS distinct_hospitals,
       count(DISTINCT nullif(hpid, '')) FILTER (hvec <= 0) AS saturated_hospitals
FROM er_realtime
GROUP BY 1, 2
