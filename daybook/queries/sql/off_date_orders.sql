WITH delivered AS ($delivered),
proper AS (SELECT order_id FROM order_history UNION SELECT order_id FROM delivered WHERE dt = run_date)
SELECT delivery_id, dt AS order_date, run_date, (run_date - dt)::INT AS days_late, count(*) AS records,
       coalesce(sum(total), 0)::DECIMAL(26, 4) AS total_sum, count(*) - count(p.order_id) AS unrecovered
FROM delivered d LEFT JOIN proper p ON p.order_id = d.order_id
WHERE dt <> run_date
GROUP BY ALL
