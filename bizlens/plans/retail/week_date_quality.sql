-- Each distinct week-date text with its parsed date, weekday, Monday flag and row count.
WITH c AS (SELECT week_date AS week_date_text, count(*) AS rows FROM (SELECT DISTINCT * FROM weekly_sales) GROUP BY 1),
p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(week_date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 THEN try_strptime('20' || split_part(trim(week_date_text), '/', 3) || '-' || split_part(trim(week_date_text), '/', 2)
                                   || '-' || split_part(trim(week_date_text), '/', 1), '%Y-%m-%d')::DATE END AS week_date
  FROM c
)
SELECT week_date_text, week_date, dayname(week_date) AS weekday, coalesce(dayofweek(week_date) = 1, false) AS is_monday, rows FROM p
