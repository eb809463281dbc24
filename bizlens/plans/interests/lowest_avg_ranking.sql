-- Five interests with the lowest mean ranking, ties kept.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
),
dated AS (SELECT * FROM clean WHERE month_date IS NOT NULL),
months AS (SELECT interest_id, count(DISTINCT month_date) AS months_present FROM dated GROUP BY interest_id),
dense AS (SELECT d.* FROM dated d JOIN months m USING (interest_id) WHERE m.months_present >= 6),
a AS (SELECT d.interest_id, m.interest_name, avg(d.ranking)::DOUBLE AS avg_ranking
       FROM dense d JOIN interest_map m ON m.id = d.interest_id GROUP BY 1, 2)
SELECT interest_id, interest_name, avg_ranking FROM (SELECT *, rank() OVER (ORDER BY avg_ranking) AS r FROM a) WHERE r <= 5
