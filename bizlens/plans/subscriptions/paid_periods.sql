-- Paid plans starting in 2024 with a cutoff at the next kept paid start, else year end.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name, price) AS (VALUES (1, 'basic monthly', 9.90::DECIMAL(5,2)), (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00)),
kept AS (SELECT * FROM log WHERE plan_id IN (1, 2, 3) AND year(start_date) = 2024)
SELECT k.customer_id, k.plan_id, p.plan_name, k.start_date,
       coalesce(lead(k.start_date) OVER (PARTITION BY k.customer_id ORDER BY k.start_date, k.plan_id),
                DATE '2024-12-31') AS cutoff_date,
       p.price::DECIMAL(5,2) AS amount
FROM kept k JOIN plans p USING (plan_id)
