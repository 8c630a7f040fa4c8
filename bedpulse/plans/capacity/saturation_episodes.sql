WITH marked AS (
    SELECT *, coalesce(lag(hvec) OVER in_order > 0
                       OR created_at > lag(created_at) OVER in_order + INTERVAL 15 MINUTE, true) AS opens,
           lead(created_at) OVER in_order AS next_at
    FROM ($readings)
    WINDOW in_order AS (PARTITION BY hpid ORDER BY created_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY hpid ORDER BY created_at) AS episode
    FROM marked
    WHERE hvec <= 0
)
SELECT hpid, min(created_at) AS started_at, max(created_at) AS last_full_at,
       last(if(next_at <= created_at + INTERVAL 15 MINUTE, next_at, NULL) ORDER BY created_at)
           AS recovered_at,
       count(*) AS readings, min(hvec) AS min_hvec
FROM numbered
GROUP BY hpid, episode
