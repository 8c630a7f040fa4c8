WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hpid ORDER BY created_at)
              - row_number() OVER (PARTITION BY hpid, notice_msg ORDER BY created_at) AS spell
    FROM ($last_per_load)
)
SELECT hpid, min(created_at) AS first_seen, max(created_at) AS last_seen, notice_msg,
       count(*) AS observations, count(*) FILTER (hvec <= 0) AS saturated
FROM numbered
WHERE notice_msg <> ''
GROUP BY hpid, notice_msg, spell
