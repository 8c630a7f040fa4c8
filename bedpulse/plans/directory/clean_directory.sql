SELECT hpid, hpname, duty_addr, duty_tel, region, split_part(duty_addr, ' ', 2) AS district,
       wgs84_lat::DOUBLE AS wgs84_lat, wgs84_lon::DOUBLE AS wgs84_lon
FROM er_hospitals
WHERE duty_eryn = '1' AND duty_addr NOT LIKE '경기도%'
