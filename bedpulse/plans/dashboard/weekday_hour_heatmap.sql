WITH grid AS (
    SELECT region, unnest(range(168)) AS slot FROM (SELECT DISTINCT region FROM er_realtime)
)
SELECT grid.region, (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day,
       count(id) AS observations, count(id) FILTER (hvec <= 0) AS saturated,
       100 * saturated / nullif(observations, 0) AS saturation_pct, avg(hvec) AS avg_beds
FROM grid LEFT JOIN er_realtime seen
    ON seen.region IS NOT DISTINCT FROM grid.region
    AND (isodow(created_at) - 1) * 24 + hour(created_at) = slot
GROUP BY 1, 2, 3
