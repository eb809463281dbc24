-- Metric rows dated before their interest's creation month.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
),
dated AS (SELECT * FROM clean WHERE month_date IS NOT NULL)
SELECT d.interest_id, d.month_date, m.created_at, d.composition, d.ranking
FROM dated d JOIN interest_map m ON m.id = d.interest_id
WHERE d.month_date < date_trunc('month', m.created_at)::DATE
