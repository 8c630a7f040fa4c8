WITH compared AS (
    SELECT id, hpid, created_at, count(*) OVER equal AS copies, id > min(id) OVER equal AS is_repeat
    FROM er_realtime
    WINDOW equal AS (
        PARTITION BY created_at, hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn,
                     hvventiayn, notice_msg, data_type, duty_tel, region
    )
), batches AS (
    SELECT created_at, count(*) AS row_count, count(*) - count(nullif(hpid, '')) AS unnamed_rows,
           count(*) FILTER (is_repeat) AS repeated_rows, min(id) AS first_id, max(id) AS last_id,
           bool_and(copies > 1) AS all_twice, max(id) FILTER (is_repeat) AS last_repeat
    FROM compared
    GROUP BY created_at
), followed AS (
    SELECT *, date_diff('microsecond', created_at, lead(created_at) OVER in_order) AS pause,
           lead(first_id) OVER in_order AS next_id
    FROM batches
    WINDOW in_order AS (ORDER BY created_at)
)
SELECT * EXCLUDE (pause, next_id, all_twice, last_repeat), pause / 1e6 AS pause_seconds,
       coalesce(pause > 900000000, false) AS stalled,
       all_twice OR coalesce(last_repeat > next_id, false) AS retried
FROM followed
