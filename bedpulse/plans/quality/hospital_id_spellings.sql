WITH reporters AS (
    SELECT hpid, count(*) AS observations, min(created_at) AS first_seen,
           max(created_at) AS last_seen
    FROM er_realtime
    WHERE hpid <> ''
    GROUP BY hpid
), hospitals AS (
    SELECT $loose_hpid AS loose, first(hpid ORDER BY observations DESC, hpid) AS usual_hpid,
           count(*) AS spellings
    FROM reporters
    GROUP BY 1
)
SELECT reporters.*, usual_hpid, spellings
FROM reporters JOIN hospitals ON loose = $loose_hpid
WHERE spellings > 1
