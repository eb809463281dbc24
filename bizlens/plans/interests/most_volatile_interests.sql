-- Five interests with the most volatile percentile ranking, with extremes and months.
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
s AS (SELECT interest_id, stddev_samp(percentile_ranking) AS volatility, min(percentile_ranking) AS min_pct,
              max(percentile_ranking) AS max_pct FROM dense GROUP BY interest_id),
t AS (SELECT * FROM (SELECT *, rank() OVER (ORDER BY volatility DESC) AS r FROM s WHERE volatility IS NOT NULL) WHERE r <= 5)
SELECT t.interest_id, m.interest_name, t.volatility, t.min_pct,
  (SELECT min(month_date) FROM dense d WHERE d.interest_id = t.interest_id AND d.percentile_ranking = t.min_pct) AS min_month,
  t.max_pct,
  (SELECT min(month_date) FROM dense d WHERE d.interest_id = t.interest_id AND d.percentile_ranking = t.max_pct) AS max_month
FROM t LEFT JOIN interest_map m ON m.id = t.interest_id
