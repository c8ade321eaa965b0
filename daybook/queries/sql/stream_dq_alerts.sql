SELECT delivery_id, rule_name, run_date, count(*) AS errors FROM ($offences) GROUP BY ALL
