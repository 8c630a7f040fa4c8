SELECT * FROM er_realtime
WHERE hpid <> ''
QUALIFY row_number() OVER (PARTITION BY hpid, created_at ORDER BY id DESC) = 1
