SELECT *, least(lead(created_at) OVER (PARTITION BY hpid ORDER BY created_at),
                created_at + INTERVAL 15 MINUTE) AS held_until
FROM ($readings)
