SELECT run_date AS promoted_date, max(delivery_id) AS delivery_id
FROM ($verdicts) WHERE verdict = 'pass' GROUP BY run_date
