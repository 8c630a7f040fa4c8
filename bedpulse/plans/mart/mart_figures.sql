sign(sum(hvec)) * ((200 * abs(sum(hvec)) + count(hvec)) // nullif(2 * count(hvec), 0)) / 100
    AS avg_beds,
count(*) FILTER (hvec <= 0) AS zero_count,
count(*) AS total_hospitals,
((2000 * count(*) FILTER (hvec <= 0) + count(*)) // (2 * count(*))) / 10 AS saturation_pct
