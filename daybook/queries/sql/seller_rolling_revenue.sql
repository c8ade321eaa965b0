WITH days AS (SELECT seller_id, dt, sum(total_amount)::DECIMAL(20, 2) AS revenue FROM order_history GROUP BY ALL)
SELECT d.seller_id, d.dt, d.revenue,
       (sum(e.revenue) FILTER (e.dt > d.dt - 7))::DECIMAL(20, 2) AS revenue_7d,
       (sum(e.revenue) FILTER (e.dt > d.dt - 28))::DECIMAL(20, 2) AS revenue_28d,
       sum(e.revenue)::DECIMAL(20, 2) AS revenue_to_date,
       (d.dt - max(e.dt) FILTER (e.dt < d.dt))::INT AS days_since_sale
FROM days d JOIN days e ON e.seller_id = d.seller_id AND e.dt <= d.dt
GROUP BY d.seller_id, d.dt, d.revenue
