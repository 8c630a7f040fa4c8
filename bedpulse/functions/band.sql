CASE WHEN hvec > 10 THEN 'available'
     WHEN hvec BETWEEN 0 AND 9 THEN 'near_saturation'
     WHEN hvec < 0 THEN 'saturated'
     ELSE 'none' END
