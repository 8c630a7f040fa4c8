SELECT run_id, started_at,
       date_trunc('hour', data_interval_start + INTERVAL 9 HOUR) AS range_start,
       date_trunc('hour', data_interval_end + INTERVAL 9 HOUR) AS range_end
FROM hourly_runs
