SELECT min(id) AS id, hpid, created_at, created_at::DATE AS created_date, hvec, count(*) AS copies
FROM er_realtime
WHERE hpid <> ''
GROUP BY hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn, hvventiayn,
         notice_msg, data_type, created_at, duty_tel, region
