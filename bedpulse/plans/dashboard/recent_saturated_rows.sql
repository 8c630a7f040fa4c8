SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS place,
       id, hpid, hpname, region, hvec, notice_msg, created_at
FROM er_realtime
WHERE hvec <= 0
QUALIFY place <= 5000
