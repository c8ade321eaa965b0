SELECT seller_id, count(*) AS orders_count, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       sum(listed)::DECIMAL(30, 2) AS list_value, count(*) FILTER (total_amount < listed) AS discounted_orders,
       sum(total_amount)::DOUBLE / nullif(sum(listed), 0)::DOUBLE AS realisation
FROM (SELECT *, quantity * price_then::DECIMAL(22, 2) AS listed FROM ($orders_as_listed) WHERE price_then > 0)
GROUP BY seller_id
