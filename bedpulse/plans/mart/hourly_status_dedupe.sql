SELECT stat_hour, region, id, avg_beds::DOUBLE AS avg_beds, zero_count::BIGINT AS zero_count,
       total_hospitals::BIGINT AS total_hospitals, saturation_pct::DOUBLE AS saturation_pct,
       created_at,
       count(*) OVER reruns AS copies,
       count(DISTINCT (avg_beds, zero_count, total_hospitals, saturation_pct)) OVER reruns > 1
           AS conflicting
FROM er_hourly_status
WINDOW reruns AS (PARTITION BY stat_hour, region)
QUALIFY row_number() OVER (reruns ORDER BY created_at DESC, id DESC) = 1
