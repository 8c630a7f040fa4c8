SELECT *, row_number() OVER (ORDER BY saturation_pct DESC, hour_of_day) = 1 AS is_peak,
       row_number() OVER (ORDER BY avg_beds NULLS LAST, hour_of_day) = 1 AND avg_beds IS NOT NULL
           AS is_fewest_beds
FROM (
    SELECT hour(created_at)::INT AS hour_of_day, count(*) AS observations,
           count(*) FILTER (hvec <= 0) AS saturated,
           100 * saturated / observations AS saturation_pct, avg(hvec) AS avg_beds
    FROM er_realtime
    GROUP BY 1
)
