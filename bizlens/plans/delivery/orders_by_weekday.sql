-- Distinct orders and items per weekday.
SELECT dayname(order_time) AS weekday, count(DISTINCT order_id) AS orders, count(*) AS items FROM customer_orders GROUP BY 1
