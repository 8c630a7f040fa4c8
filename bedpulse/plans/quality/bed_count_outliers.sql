WITH centred AS (
    SELECT id, hpid, created_at, hvec, median(hvec::DOUBLE) OVER (PARTITION BY hpid) AS median_hvec
    FROM er_realtime
    WHERE hpid <> '' AND hvec IS NOT NULL
), scaled AS (
    SELECT *, greatest(median(abs(hvec - median_hvec)) OVER (PARTITION BY hpid), 1) AS spread
    FROM centred
)
SELECT *, (hvec - median_hvec) / spread AS score FROM scaled WHERE abs(score) > 10
