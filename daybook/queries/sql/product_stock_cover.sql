WITH report AS (SELECT max(dt) + 1 AS day FROM order_history),
listed AS (
    SELECT * FROM ($product_records) WHERE snapshot_date <= (FROM report)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, record_no DESC) = 1
), sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM order_history WHERE dt >= (FROM report) - 28
    GROUP BY ALL
)
SELECT product_id, category, stock, coalesce(units, 0) AS units_28d,
       CASE WHEN stock IS NOT NULL AND units > 0 THEN 28 * greatest(stock, 0)::DOUBLE / units END AS cover_days
FROM listed LEFT JOIN sold USING (product_id) WHERE active
