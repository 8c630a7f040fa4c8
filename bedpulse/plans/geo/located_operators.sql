SELECT hpid, wgs84_lat, wgs84_lon, hvec
FROM er_hospitals LEFT JOIN ($latest_observations) USING (hpid)
WHERE duty_eryn = '1' AND wgs84_lat BETWEEN 33 AND 39 AND wgs84_lon BETWEEN 124 AND 132
