SELECT (SELECT max(created_at) FROM er_realtime) AS as_of,
       (SELECT count(*) FROM er_realtime) AS observations,
       count(*) AS hospitals,
       count(*) FILTER (hvec > 10) AS available,
       count(*) FILTER (hvec BETWEEN 0 AND 9) AS near_saturation,
       count(*) FILTER (hvec < 0) AS saturated,
       count(*) FILTER (hvec = 10 OR hvec IS NULL) AS unbanded,
       coalesce(sum(hvec) FILTER (hvec > 0), 0)::BIGINT AS free_beds,
       (SELECT count(*) FROM ($clean_directory)) AS er_operators
FROM ($latest_observations)
