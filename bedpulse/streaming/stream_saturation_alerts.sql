SELECT hpid, event_time, if(hvec <= 0, 'raised', 'cleared') AS alert, hvec,
       lag(hvec) OVER (PARTITION BY hpid ORDER BY event_time) AS previous_hvec
FROM (
    SELECT hpid, event_time, min(hvec) AS hvec FROM ($usable_events) WHERE hvec IS NOT NULL GROUP BY 1, 2
)
QUALIFY (hvec <= 0) <> coalesce(previous_hvec <= 0, false)
