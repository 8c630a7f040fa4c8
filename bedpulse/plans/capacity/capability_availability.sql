WITH capable AS (
    SELECT hpid, region, capability, count(*) OVER (PARTITION BY region, capability) AS listed
    FROM (
        SELECT *, unnest(['stroke', 'cardiac', 'trauma', 'pediatric']) AS capability,
               unnest([mk_stroke, mk_cardiac, mk_trauma, mk_pediatric]) AS flag
        FROM er_hospitals
    )
    WHERE duty_eryn = '1' AND flag = 'Y'
), closing AS (
    SELECT hpid, date_trunc('hour', created_at) AS stat_hour, last(hvec ORDER BY created_at, id) AS beds
    FROM er_realtime
    WHERE hvec IS NOT NULL
    GROUP BY 1, 2
)
SELECT stat_hour, region, capability, listed, count(*) AS reporting,
       count(*) FILTER (beds > 0) AS with_beds, sum(if(beds > 0, beds, 0))::BIGINT AS free_beds
FROM closing JOIN capable USING (hpid)
GROUP BY 1, 2, 3, 4
