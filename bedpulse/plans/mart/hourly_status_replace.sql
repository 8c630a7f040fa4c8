SELECT DISTINCT stat_hour, region, NULL::BIGINT AS stored_id,
       avg_beds, zero_count, total_hospitals, saturation_pct
FROM ($hourly_status_job)
UNION ALL
SELECT stat_hour, region, id, avg_beds::DOUBLE, zero_count, total_hospitals, saturation_pct::DOUBLE
FROM er_hourly_status
ANTI JOIN ($aligned_ranges) ON stat_hour >= range_start AND stat_hour < range_end
