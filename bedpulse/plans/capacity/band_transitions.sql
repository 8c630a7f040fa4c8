WITH pairs AS (
    SELECT region, $band AS from_band, lead($band) OVER in_order AS to_band
    FROM ($readings)
    WINDOW in_order AS (PARTITION BY hpid ORDER BY created_at)
    QUALIFY lead(created_at) OVER in_order <= created_at + INTERVAL 15 MINUTE
)
SELECT region, from_band, to_band, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY region, from_band) AS probability
FROM pairs
GROUP BY 1, 2, 3
