SELECT region, first(hour_of_day ORDER BY pct DESC, hour_of_day) AS peak_hour, max(pct) AS peak_pct,
       first(hour_of_day ORDER BY beds, hour_of_day) FILTER (beds IS NOT NULL) AS fewest_beds_hour,
       min(beds) AS fewest_beds_avg
FROM (
    SELECT region, hour(created_at)::INT AS hour_of_day,
           100 * count(*) FILTER (hvec <= 0) / count(*) AS pct, avg(hvec) AS beds
    FROM er_realtime
    GROUP BY 1, 2
)
GROUP BY 1
