WITH ok AS (
    SELECT * FROM dated WHERE report_id NOT IN (SELECT report_id FROM dated WHERE day_first IS NULL)
)
SELECT report_id, reg_number, day_first AS day, CAST(sum(stops) AS BIGINT) AS stops FROM ok GROUP BY ALL
