SELECT date_trunc('hour', created_at) AS stat_hour, er_hospitals.region, $mart_figures
FROM er_realtime JOIN er_hospitals USING (hpid)
GROUP BY 1, 2
