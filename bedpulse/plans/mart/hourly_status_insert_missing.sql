SELECT stat_hour, region, run_id, avg_beds, zero_count, total_hospitals, saturation_pct
FROM ($hourly_status_job) fresh
ANTI JOIN er_hourly_status mart
    ON mart.stat_hour = fresh.stat_hour AND mart.region IS NOT DISTINCT FROM fresh.region
QUALIFY row_number() OVER (PARTITION BY stat_hour, region ORDER BY created_at, run_id) = 1
