SELECT hpid, date_trunc('hour', created_at) AS stat_hour, count(*) AS observations,
       count(hvec) AS counted_rows, count(*) FILTER (hvec <= 0) AS zero_count,
       CAST(coalesce(sum(hvec), 0) AS BIGINT) AS hvec_sum,
       min(hvec) AS min_hvec, max(hvec) AS max_hvec
FROM er_realtime
WHERE CAST(created_at AS DATE) < (SELECT CAST(max(created_at) AS DATE) - 2 FROM er_realtime)
GROUP BY hpid, stat_hour
