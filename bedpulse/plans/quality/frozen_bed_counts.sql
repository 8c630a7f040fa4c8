WITH marked AS (
    SELECT *, lag([hvec, hvoc, hvgc]) OVER in_order IS DISTINCT FROM [hvec, hvoc, hvgc]
              OR created_at > lag(created_at) OVER in_order + INTERVAL 15 MINUTE AS opens
    FROM ($readings)
    WINDOW in_order AS (PARTITION BY hpid ORDER BY created_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY hpid ORDER BY created_at) AS run FROM marked
)
SELECT hpid, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS readings,
       hvec, hvoc, hvgc
FROM numbered
GROUP BY hpid, run, hvec, hvoc, hvgc
HAVING ended_at >= started_at + INTERVAL 3 HOUR
