SELECT hpid, latest.hpname, hvec, $band AS band, hvctayn, hvventiayn, notice_msg,
       latest.duty_tel, latest.region, created_at,
       duty_addr, wgs84_lat::DOUBLE AS wgs84_lat, wgs84_lon::DOUBLE AS wgs84_lon
FROM ($latest_observations) latest LEFT JOIN er_hospitals USING (hpid)
