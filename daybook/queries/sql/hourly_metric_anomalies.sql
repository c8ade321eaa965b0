WITH readings AS (SELECT * FROM ($newest_readings) WHERE metric_value IS NOT NULL)
SELECT r.metric_type, r.metric_date, r.hour_of_day, r.metric_value, avg(b.metric_value) AS baseline_mean,
       stddev_samp(b.metric_value) AS baseline_sd, (r.metric_value - baseline_mean) / baseline_sd AS z_score
FROM readings r JOIN readings b ON b.metric_type = r.metric_type AND b.hour_of_day = r.hour_of_day
 AND b.metric_date BETWEEN r.metric_date - 28 AND r.metric_date - 1
GROUP BY r.metric_type, r.metric_date, r.hour_of_day, r.metric_value
HAVING count(*) >= 14 AND count(DISTINCT b.metric_value) > 1 AND abs(z_score) > 3
