SELECT *, (rank() OVER (PARTITION BY region ORDER BY er_operators DESC))::INT AS district_rank
FROM (
    SELECT region, split_part(duty_addr, ' ', 2) AS district,
           count(*) AS institutions, count(*) FILTER (duty_eryn = '1') AS er_operators
    FROM er_hospitals
    WHERE duty_addr NOT LIKE '경기도%'
    GROUP BY 1, 2
)
WHERE er_operators > 0
