WITH months AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, seller_id, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM order_history GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place,
       revenue::DOUBLE / nullif(sum(revenue) OVER whole, 0)::DOUBLE AS revenue_share,
       (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER whole, 0)::DOUBLE AS cumulative_share
FROM months
WINDOW whole AS (PARTITION BY month_start), ranking AS (PARTITION BY month_start ORDER BY revenue DESC, seller_id)
