-- Payments dated in 2024: monthly or yearly anniversaries of each paid step until the next step;
-- pro monthly to pro annual switches on the next monthly anniversary; upgrades from basic get 9.90 off.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name, price) AS (VALUES (1, 'basic monthly', 9.90::DECIMAL(7,2)), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00)),
s AS (
  SELECT customer_id, plan_id, start_date,
         lead(start_date) OVER w AS next_start, lead(plan_id) OVER w AS next_plan,
         lag(start_date) OVER w AS prev_start, lag(plan_id) OVER w AS prev_plan
  FROM log WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
), eff AS (
  SELECT customer_id, plan_id, prev_plan,
         CASE WHEN plan_id = 3 AND prev_plan = 2 THEN
           CASE WHEN (prev_start + to_months((year(start_date) - year(prev_start)) * 12 + month(start_date) - month(prev_start)))::DATE >= start_date
                THEN (prev_start + to_months((year(start_date) - year(prev_start)) * 12 + month(start_date) - month(prev_start)))::DATE
                ELSE (prev_start + to_months((year(start_date) - year(prev_start)) * 12 + month(start_date) - month(prev_start) + 1))::DATE END
         ELSE start_date END AS eff_start,
         CASE WHEN plan_id = 2 AND next_plan = 3 THEN
           CASE WHEN (start_date + to_months((year(next_start) - year(start_date)) * 12 + month(next_start) - month(start_date)))::DATE >= next_start
                THEN (start_date + to_months((year(next_start) - year(start_date)) * 12 + month(next_start) - month(start_date)))::DATE
                ELSE (start_date + to_months((year(next_start) - year(start_date)) * 12 + month(next_start) - month(start_date) + 1))::DATE END
         ELSE next_start END AS eff_end
  FROM s WHERE plan_id IN (1, 2, 3)
), pay AS (
  SELECT e.customer_id, e.plan_id, e.prev_plan, k,
         (e.eff_start + to_months(k * CASE WHEN e.plan_id = 3 THEN 12 ELSE 1 END))::DATE AS payment_date,
         e.eff_end
  FROM eff e, generate_series(0, 24) g(k)
)
SELECT p.customer_id, p.payment_date, p.plan_id, pl.plan_name,
       (pl.price - CASE WHEN p.k = 0 AND p.prev_plan = 1 AND p.plan_id IN (2, 3) THEN 9.90 ELSE 0 END)::DECIMAL(7,2) AS amount,
       row_number() OVER (PARTITION BY p.customer_id ORDER BY p.payment_date)::INTEGER AS payment_no
FROM pay p JOIN plans pl USING (plan_id)
WHERE (p.eff_end IS NULL OR p.payment_date < p.eff_end)
  AND p.payment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
