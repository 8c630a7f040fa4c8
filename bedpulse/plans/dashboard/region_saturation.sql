SELECT *, (rank() OVER (ORDER BY saturation_pct DESC))::INT AS saturation_rank
FROM (
    SELECT region, count(*) AS observations, count(*) FILTER (hvec <= 0) AS saturated,
           count(DISTINCT nullif(hpid, '')) AS hospitals,
           ((20000 * saturated + observations) // (2 * observations)) / 100 AS saturation_pct
    FROM er_realtime
    GROUP BY 1
)
