SELECT CASE grouping(region, district, hpid)
           WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'district' ELSE 'hospital'
       END AS grain,
       region, district, hpid, count(*) AS observations, count(*) FILTER (hvec <= 0) AS saturated,
       count(DISTINCT hpid) AS hospitals,
       100 * saturated / observations AS saturation_pct, avg(hvec) AS avg_beds
FROM (
    SELECT er_hospitals.region, coalesce(split_part(duty_addr, ' ', 2), '') AS district, hpid, hvec
    FROM er_realtime JOIN er_hospitals USING (hpid)
    WHERE duty_eryn = '1'
)
GROUP BY ROLLUP (region, district, hpid)
HAVING count(*) > 0
