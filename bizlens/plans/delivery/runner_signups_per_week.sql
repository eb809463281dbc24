-- Runners per week of registration, weeks counted from 1 January (days 1-7 are week 1).
WITH r AS (
  SELECT registration_date AS d, make_date(year(registration_date), 1, 1) AS y FROM runners
)
SELECT year(d)::INTEGER AS registration_year, (datediff('day', y, d) // 7 + 1)::INTEGER AS week,
       (y + INTERVAL 7 DAY * (datediff('day', y, d) // 7))::DATE AS week_start, count(*) AS runners
FROM r GROUP BY 1, 2, 3
