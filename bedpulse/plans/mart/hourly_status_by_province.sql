WITH addresses AS (
    SELECT $loose_hpid AS loose, first(province ORDER BY hpid) AS listed_in
    FROM ($directory_location_repair)
    WHERE province IS NOT NULL
    GROUP BY 1
)
SELECT date_trunc('hour', created_at) AS stat_hour, coalesce(listed_in, region, '기타') AS province,
       $mart_figures, count(listed_in) AS placed_by_address
FROM er_realtime LEFT JOIN addresses ON loose = $loose_hpid
WHERE hpid <> ''
GROUP BY 1, 2
