WITH moments AS (
    SELECT hpid, event_time, count(*) AS events, count(*) - count(hvec) AS uncounted,
           event_time > lag(event_time) OVER (PARTITION BY hpid ORDER BY event_time)
                        + INTERVAL 15 MINUTE AS opens
    FROM ($usable_events)
    GROUP BY 1, 2
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hpid ORDER BY event_time) AS session_no
    FROM moments
)
SELECT hpid, min(event_time) AS first_event, max(event_time) AS last_event,
       sum(events)::BIGINT AS event_count, sum(uncounted)::BIGINT AS without_count
FROM numbered
GROUP BY hpid, session_no
