-- Sales per transaction per year and platform, two ways.
WITH raw AS (SELECT DISTINCT * FROM weekly_sales),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(week_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 THEN try_strptime('20' || split_part(trim(week_date), '/', 3) || '-' || split_part(trim(week_date), '/', 2)
                                   || '-' || split_part(trim(week_date), '/', 1), '%Y-%m-%d')::DATE END AS wd
  FROM raw
),
clean AS (
  SELECT wd AS week_date,
         ((dayofyear(wd) + 7 - (dayofweek(wd) + 1)) // 7)::INTEGER AS week_number,
         month(wd)::INTEGER AS month_number, year(wd)::INTEGER AS calendar_year,
         region, platform,
         CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown' ELSE segment END AS segment,
         CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown'
              WHEN right(segment, 1) = '1' THEN 'Young Adults' WHEN right(segment, 1) = '2' THEN 'Middle Aged'
              WHEN right(segment, 1) IN ('3', '4') THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE WHEN segment IS NULL OR segment = 'null' THEN 'unknown'
              WHEN left(segment, 1) = 'C' THEN 'Couples' WHEN left(segment, 1) = 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales,
         CASE WHEN transactions <> 0 THEN
           (sign(sales) * sign(transactions) * ((2 * abs(sales)::HUGEINT * 100 + abs(transactions)) // (2 * abs(transactions))) / 100)::DECIMAL(12,2)
         END AS avg_transaction
  FROM parsed
),
dated AS (SELECT * FROM clean WHERE week_date IS NOT NULL)
SELECT calendar_year, platform, sum(sales) / nullif(sum(transactions), 0) AS weighted_avg,
  avg(avg_transaction::DOUBLE) AS row_avg FROM dated GROUP BY 1, 2
