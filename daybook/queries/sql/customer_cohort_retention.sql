WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ($customers) WHERE signup_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, dt)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM order_history JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
