SELECT region, $band AS band, count(*) AS observations,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_pct
FROM er_realtime
GROUP BY 1, 2
