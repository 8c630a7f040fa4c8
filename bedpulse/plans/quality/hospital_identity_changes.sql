WITH reported AS (
    SELECT hpid, created_at, unnest(['hpname', 'duty_tel', 'region']) AS field,
           unnest([hpname, duty_tel, region]) AS value
    FROM er_realtime
    WHERE hpid <> ''
)
SELECT hpid, field, value, count(*) AS observations,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) OVER same_field AS variants,
       max(created_at) = max(max(created_at)) OVER same_field AS is_current
FROM reported
WHERE value IS NOT NULL
GROUP BY hpid, field, value
WINDOW same_field AS (PARTITION BY hpid, field)
QUALIFY variants > 1
