-- Items ordered per hour of day.
SELECT hour(order_time)::INTEGER AS hour_of_day, count(*) AS items FROM customer_orders GROUP BY 1
