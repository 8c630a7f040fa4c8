SELECT created_at::DATE AS stat_date, region, equipment,
       count(*) FILTER (flag = 'Y') AS yes_count, count(*) FILTER (flag = 'N') AS no_count,
       count(*) - yes_count - no_count AS unknown_count,
       count(*) FILTER (flag = 'Y' AND hvec > 0) AS yes_with_bed,
       100 * yes_count / nullif(yes_count + no_count, 0) AS available_pct
FROM (
    SELECT *, unnest(['ct', 'mri', 'angiography', 'ventilator']) AS equipment,
           unnest([hvctayn, hvmriayn, hvangioayn, hvventiayn]) AS flag
    FROM er_realtime
    WHERE hpid <> ''
)
GROUP BY 1, 2, 3
