SELECT * FROM hourly_metrics
QUALIFY row_number() OVER (PARTITION BY metric_date, hour_of_day, metric_type ORDER BY fetched_at DESC) = 1
