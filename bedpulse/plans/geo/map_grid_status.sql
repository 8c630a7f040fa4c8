SELECT floor(wgs84_lat * 10)::INT AS cell_lat, floor(wgs84_lon * 10)::INT AS cell_lon,
       count(*) AS er_operators, count(hvec) AS reporting, count(*) FILTER (hvec <= 0) AS saturated,
       sum(if(hvec > 0, hvec, 0))::BIGINT AS free_beds,
       avg(wgs84_lat)::DOUBLE AS centre_lat, avg(wgs84_lon)::DOUBLE AS centre_lon
FROM ($located_operators)
GROUP BY 1, 2
