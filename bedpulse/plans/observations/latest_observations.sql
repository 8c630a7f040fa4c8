SELECT * FROM er_realtime
WHERE hpid <> ''
QUALIFY row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, id DESC) = 1
