WITH RECURSIVE moves AS (
    SELECT * FROM ($band_transitions) WHERE from_band <> 'saturated'
), walks(region, from_band, steps, band, chance) AS (
    SELECT region, from_band, 1, to_band, probability FROM moves
    UNION ALL
    SELECT walks.region, walks.from_band, steps + 1, to_band, sum(chance * probability)
    FROM walks JOIN moves ON moves.region IS NOT DISTINCT FROM walks.region AND moves.from_band = band
    WHERE steps < 12
    GROUP BY 1, 2, 3, 4
)
SELECT region, from_band, polls_ahead::INT AS polls_ahead,
       sum(if(band = 'saturated', chance, 0)) AS probability
FROM (SELECT *, unnest(range(steps, 13)) AS polls_ahead FROM walks)
GROUP BY 1, 2, 3
