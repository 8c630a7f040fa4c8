WITH overloaded AS (
    SELECT *, tick_at - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY region ORDER BY tick_at)
                  AS overload
    FROM ($region_free_beds_timeline)
    WHERE 2 * saturated_hospitals >= hospitals
)
SELECT region, min(tick_at) AS started_at, max(tick_at) + INTERVAL 5 MINUTE AS ended_at,
       max(100 * saturated_hospitals / hospitals) AS peak_pct, min(free_beds) AS fewest_beds,
       min(hospitals) AS fewest_hospitals
FROM overloaded
GROUP BY region, overload
