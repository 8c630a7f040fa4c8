-- Brute force over every pair, which only small test data allows.
WITH RECURSIVE kept AS (
    SELECT * FROM ($located_operators) WHERE hvec <= 0
), links AS (
    SELECT a.hpid AS here, b.hpid AS there FROM kept a JOIN kept b ON $metres_from_a_to_b <= 5000
), reached(hpid, hvec, member) AS (
    SELECT hpid, hvec, hpid FROM kept
    UNION
    SELECT hpid, hvec, there FROM reached JOIN links ON here = member
)
SELECT reached.hpid, reached.hvec, min(member) AS hotspot_hpid, count(*) AS hotspot_size,
       (-sum(kept.hvec))::BIGINT AS hotspot_overflow
FROM reached JOIN kept ON kept.hpid = member
GROUP BY 1, 2
