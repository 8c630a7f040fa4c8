WITH phones AS (
    SELECT id, r.hpid, created_at, r.duty_tel AS own_tel, r.region,
           if(r.hpid <> '', lead(r.duty_tel IGNORE NULLS) OVER in_order, NULL) AS later_tel,
           if(r.hpid <> '', h.duty_tel, NULL) AS listed_tel
    FROM er_realtime r LEFT JOIN er_hospitals h USING (hpid)
    WINDOW in_order AS (PARTITION BY r.hpid ORDER BY created_at, id)
)
SELECT id, hpid, created_at, own_tel AS duty_tel, coalesce(region, derived) AS region,
       CASE WHEN best.region IS NOT NULL THEN 'stored'
            WHEN own_tel IS NOT NULL THEN 'own_phone'
            WHEN later_tel IS NOT NULL THEN 'later_row'
            WHEN listed_tel IS NOT NULL THEN 'directory'
            ELSE 'none' END AS region_source
FROM (
    SELECT *, coalesce(own_tel, later_tel, listed_tel) AS duty_tel, $region_of_duty_tel AS derived
    FROM phones
) best
