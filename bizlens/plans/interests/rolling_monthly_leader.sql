-- Monthly leader, three-month moving average and previous two leaders.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
),
dated AS (SELECT * FROM clean WHERE month_date IS NOT NULL),
scored AS (
  SELECT d.month_date, d.interest_id, m.interest_name,
    CASE WHEN d.index_value <> 0 THEN
      (sign(d.composition) * sign(d.index_value) * ((200 * abs(round(d.composition * 100))::HUGEINT + abs(round(d.index_value * 100))::HUGEINT)
        // (2 * abs(round(d.index_value * 100))::HUGEINT)) / 100.0)::DOUBLE END AS score
  FROM dated d JOIN interest_map m ON m.id = d.interest_id
),
lead AS (
  SELECT month_date, interest_id, interest_name, score AS max_score
  FROM (SELECT *, row_number() OVER (PARTITION BY month_date ORDER BY score DESC, interest_id) AS rn FROM scored WHERE score IS NOT NULL)
  WHERE rn = 1
),
w AS (
  SELECT *, avg(max_score) OVER (ORDER BY month_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg,
    lag(interest_name || ' : ' || printf('%.2f', max_score), 1) OVER (ORDER BY month_date) AS one_month_ago,
    lag(interest_name || ' : ' || printf('%.2f', max_score), 2) OVER (ORDER BY month_date) AS two_months_ago,
    row_number() OVER (ORDER BY month_date) AS n
  FROM lead
)
SELECT month_date, interest_id, interest_name, max_score, moving_avg, one_month_ago, two_months_ago FROM w WHERE n >= 3
