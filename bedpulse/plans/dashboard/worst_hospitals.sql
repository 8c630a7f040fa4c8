SELECT (row_number() OVER (ORDER BY hvec, hpid))::INT AS place,
       hpid, hpname, region, hvec AS min_hvec, created_at AS worst_at
FROM (
    SELECT * FROM er_realtime
    WHERE hpid <> '' AND hvec IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hpid ORDER BY hvec, created_at, id) = 1
)
QUALIFY place <= 10
