SELECT delivery_id, run_date, rule_name, order_id, dt AS order_date, quantity, total, status FROM ($offences)
