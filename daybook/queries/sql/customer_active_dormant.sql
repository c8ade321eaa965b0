WITH standing AS (
    SELECT c.dt, customer_id, min(o.dt) AS first_order, max(o.dt) AS last_order,
           max(o.dt) FILTER (o.dt < c.dt) AS last_before
    FROM ($calendar) c JOIN (SELECT DISTINCT customer_id, dt FROM order_history) o ON o.dt <= c.dt
    GROUP BY ALL
)
SELECT dt, count(*) FILTER (last_order = dt) AS active_customers,
       count(*) FILTER (first_order = dt) AS new_customers,
       count(*) FILTER (last_order >= dt - 29) AS recent_customers,
       count(*) FILTER (last_order < dt - 29) AS dormant_customers,
       count(*) FILTER (last_order = dt AND last_before < dt - 1 - 29) AS reactivated_customers
FROM standing GROUP BY dt
