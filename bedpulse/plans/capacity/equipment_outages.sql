WITH flags AS (
    SELECT id, hpid, created_at, unnest(['ct', 'mri', 'angiography', 'ventilator']) AS equipment,
           unnest([hvctayn, hvmriayn, hvangioayn, hvventiayn]) AS flag
    FROM er_realtime
    WHERE hpid <> ''
), states AS (
    SELECT hpid, equipment, created_at, arg_max(flag, id) = 'N' AS down
    FROM flags
    WHERE flag IN ('Y', 'N')
    GROUP BY hpid, equipment, created_at
), ended AS (
    SELECT *, min(created_at) FILTER (NOT down)
                  OVER (PARTITION BY hpid, equipment ORDER BY created_at DESC) AS ended_at,
           bool_or(NOT down) OVER (PARTITION BY hpid, equipment ORDER BY created_at) AS was_usable
    FROM states
)
SELECT hpid, equipment, min(created_at) AS started_at, ended_at,
       date_diff('microsecond', min(created_at), ended_at) / 1e6 AS down_seconds, was_usable
FROM ended
WHERE down
GROUP BY hpid, equipment, ended_at, was_usable
