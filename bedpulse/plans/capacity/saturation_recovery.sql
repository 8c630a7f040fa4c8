WITH lengths AS (
    SELECT hour(started_at)::INT AS start_hour, recovered_at,
           5 * ((date_diff('microsecond', started_at, coalesce(recovered_at, last_full_at))
                 + 150000000) // 300000000) AS minutes
    FROM ($saturation_episodes)
), steps AS (
    SELECT start_hour, step.minutes, count(*) AS watched,
           count(recovered_at) FILTER (lengths.minutes = step.minutes) AS recovered
    FROM (SELECT DISTINCT start_hour, minutes FROM lengths) AS step JOIN lengths USING (start_hour)
    WHERE lengths.minutes >= step.minutes
    GROUP BY 1, 2
)
SELECT *, 1 - product(1 - recovered / watched) OVER (PARTITION BY start_hour ORDER BY minutes)
              AS probability
FROM steps
