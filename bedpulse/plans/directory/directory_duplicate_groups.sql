WITH RECURSIVE squeezed AS (
    SELECT hpid, duty_eryn, nullif(regexp_replace(duty_tel, '[^0-9]', '', 'g'), '') AS phone,
           nullif(regexp_replace(hpname, '[\s\v\x85\pZ]', '', 'g'), '') || ' '
               || nullif(regexp_replace(duty_addr, '[\s\v\x85\pZ]', '', 'g'), '') AS cased,
           translate(cased, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
    FROM er_hospitals
), links AS (
    SELECT a.hpid AS here, b.hpid AS there FROM squeezed a JOIN squeezed b USING (phone)
    UNION
    SELECT a.hpid, b.hpid FROM squeezed a JOIN squeezed b USING (site)
), reached(hpid, member) AS (
    SELECT hpid, hpid FROM squeezed
    UNION
    SELECT hpid, there FROM reached JOIN links ON here = member
)
SELECT reached.hpid, min(member) AS group_hpid, count(*) AS group_size,
       count(*) FILTER (duty_eryn = '1') AS group_operators
FROM reached JOIN squeezed ON squeezed.hpid = member
GROUP BY 1
