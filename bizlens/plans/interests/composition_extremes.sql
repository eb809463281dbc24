-- Interests with the ten highest and ten lowest peak compositions, with peak months.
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
peaks AS (SELECT interest_id, max(composition) AS peak FROM dense GROUP BY interest_id),
ranked AS (SELECT *, rank() OVER (ORDER BY peak DESC) AS r_top, rank() OVER (ORDER BY peak ASC) AS r_bottom FROM peaks),
chosen AS (SELECT 'top' AS side, interest_id, peak FROM ranked WHERE r_top <= 10
           UNION ALL SELECT 'bottom', interest_id, peak FROM ranked WHERE r_bottom <= 10)
SELECT c.side, c.interest_id, m.interest_name, d.month_date, c.peak AS peak_composition
FROM chosen c JOIN dense d ON d.interest_id = c.interest_id AND d.composition = c.peak
LEFT JOIN interest_map m ON m.id = c.interest_id
