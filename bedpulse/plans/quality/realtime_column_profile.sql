WITH texts AS (
    SELECT created_at::DATE AS created_date, COLUMNS(* EXCLUDE (id, created_at))::VARCHAR
    FROM er_realtime
), cells AS (
    SELECT *, if(column_name IN ('hvec', 'hvoc', 'hvgc'), try_cast(cell AS INT), length(cell)::INT)
                  AS measure
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (created_date))))
)
SELECT created_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       min(measure) AS min_value, max(measure) AS max_value
FROM cells
GROUP BY 1, 2
