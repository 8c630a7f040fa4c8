WITH operators AS (
    SELECT hpid, entry.hpname, entry.region, max(created_at) AS last_seen,
           max(created_at) FILTER (hvec IS NOT NULL) AS last_count_at,
           (SELECT max(created_at) - INTERVAL 15 MINUTE FROM er_realtime) AS stale_before
    FROM er_hospitals entry LEFT JOIN er_realtime USING (hpid)
    WHERE duty_eryn = '1'
    GROUP BY 1, 2, 3
)
SELECT hpid, hpname, region,
       CASE WHEN last_seen IS NULL THEN 'never_reported'
            WHEN last_seen < stale_before THEN 'stopped'
            ELSE 'no_count' END AS status,
       last_seen, last_count_at
FROM operators
WHERE last_count_at IS NULL OR last_count_at < stale_before
