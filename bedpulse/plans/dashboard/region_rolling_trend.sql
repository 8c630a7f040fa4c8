WITH hours AS (
    SELECT region, date_trunc('hour', created_at) AS stat_hour,
           count(*) AS n, count(*) FILTER (hvec <= 0) AS saturated, 100 * saturated / n AS pct
    FROM er_realtime
    GROUP BY 1, 2
)
SELECT this.region, this.stat_hour, this.n AS observations, this.pct AS saturation_pct,
       100 * sum(past.saturated) FILTER (past.stat_hour > this.stat_hour - INTERVAL 24 HOUR)
           / sum(past.n) FILTER (past.stat_hour > this.stat_hour - INTERVAL 24 HOUR) AS rolling_pct,
       (count(*) FILTER (past.stat_hour > this.stat_hour - INTERVAL 24 HOUR))::INT AS rolling_hours,
       max(past.pct) FILTER (past.stat_hour = this.stat_hour - INTERVAL 1 HOUR) AS previous_hour_pct,
       max(past.pct) FILTER (past.stat_hour = this.stat_hour - INTERVAL 24 HOUR) AS previous_day_pct
FROM hours this JOIN hours past
    ON past.region IS NOT DISTINCT FROM this.region
    AND past.stat_hour BETWEEN this.stat_hour - INTERVAL 24 HOUR AND this.stat_hour
GROUP BY 1, 2, 3, 4
