SELECT date_trunc('hour', event_time) AS stat_hour, er_hospitals.region, $mart_figures
FROM ($usable_events) JOIN er_hospitals USING (hpid)
GROUP BY 1, 2
