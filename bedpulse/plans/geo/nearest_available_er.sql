-- Brute force over every pair, which only small test data allows.
WITH located AS ($located_operators), distances AS (
    SELECT a.hpid, b.hpid AS alternative_hpid, $metres_from_a_to_b AS distance_m,
           b.hvec AS alternative_hvec
    FROM located a JOIN located b ON a.hvec <= 0 AND b.hvec > 0
)
SELECT hpid, (row_number() OVER (PARTITION BY hpid ORDER BY distance_m, alternative_hpid))::INT AS place,
       alternative_hpid, distance_m, alternative_hvec
FROM distances
QUALIFY place <= 3
