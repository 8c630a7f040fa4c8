SELECT seen.region AS phone_region, entry.hpid IS NOT NULL AS listed,
       entry.region AS directory_region, count(*) AS observations,
       count(DISTINCT nullif(seen.hpid, '')) AS hospitals,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY seen.region) AS share_pct
FROM er_realtime seen LEFT JOIN er_hospitals entry ON entry.hpid = seen.hpid
GROUP BY 1, 2, 3
