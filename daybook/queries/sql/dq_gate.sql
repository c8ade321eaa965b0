SELECT v.delivery_id, run_date, verdict, count(f.delivery_id) AS records,
       count(*) FILTER (verdict = 'pass' AND order_date = run_date) AS promoted_rows
FROM ($verdicts) v LEFT JOIN order_feed f ON f.delivery_id = v.delivery_id
GROUP BY ALL
