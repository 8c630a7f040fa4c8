WITH reports AS (
    SELECT DISTINCT hpid, created_at, dense_rank() OVER (ORDER BY created_at) AS load_no
    FROM er_realtime
)
SELECT hpid, created_at AS gap_start, lead(created_at) OVER in_order AS gap_end,
       (epoch_us(gap_end) - epoch_us(created_at)) / 1e6 AS gap_seconds,
       lead(load_no) OVER in_order - load_no - 1 AS loads_missed
FROM reports
WHERE hpid <> ''
WINDOW in_order AS (PARTITION BY hpid ORDER BY created_at)
QUALIFY gap_seconds > 900
