SELECT stat_hour::DATE AS stat_date, region, count(*) AS hours_present,
       sum(h.zero_count)::BIGINT AS zero_count,
       sum(h.total_hospitals)::BIGINT AS total_hospitals,
       100 * sum(h.zero_count) / nullif(sum(h.total_hospitals), 0) AS saturation_pct,
       sum(h.avg_beds * h.total_hospitals)
           / nullif(sum(h.total_hospitals) FILTER (h.avg_beds IS NOT NULL), 0) AS avg_beds,
       first(stat_hour ORDER BY h.saturation_pct DESC, stat_hour) AS peak_hour
FROM ($hourly_status_dedupe) h
GROUP BY 1, 2
