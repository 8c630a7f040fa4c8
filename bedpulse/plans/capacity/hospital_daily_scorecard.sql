WITH dated AS (
    SELECT *, unnest([created_at::DATE, created_at::DATE + 1]) AS stat_date FROM ($held_readings)
), pieces AS (
    SELECT *, epoch_us(least(held_until, (stat_date + 1)::TIMESTAMP))
              - epoch_us(greatest(created_at, stat_date::TIMESTAMP)) AS micros
    FROM dated
)
SELECT hpid, stat_date, sum(micros) / 1e6 AS covered_seconds,
       sum(if(hvec <= 0, micros, 0)) / 1e6 AS saturated_seconds,
       sum(hvec * micros) / sum(micros) AS avg_beds, min(hvec) AS min_hvec, max(hvec) AS max_hvec
FROM pieces
WHERE micros > 0
GROUP BY 1, 2
