WITH spellings AS (
    SELECT hpid, $loose_hpid AS loose
    FROM (SELECT hpid FROM er_realtime UNION SELECT hpid FROM er_hospitals)
), listed AS (
    SELECT loose, min(hpid) AS likely_hpid FROM spellings JOIN er_hospitals USING (hpid) GROUP BY 1
)
SELECT hpid, last(hpname ORDER BY created_at, id) AS hpname,
       last(region ORDER BY created_at, id) AS region, count(*) AS observations,
       min(created_at) AS first_seen, max(created_at) AS last_seen, likely_hpid
FROM er_realtime JOIN spellings USING (hpid) LEFT JOIN listed USING (loose)
WHERE hpid <> '' AND hpid NOT IN (SELECT hpid FROM er_hospitals)
GROUP BY hpid, likely_hpid
