WITH days AS (SELECT dt, coalesce(gmv, 0) AS gmv FROM ($calendar) LEFT JOIN ($order_days) USING (dt))
SELECT d.dt, d.gmv, y.gmv AS gmv_day_before, w.gmv AS gmv_week_before,
       (d.gmv - w.gmv)::DOUBLE / nullif(w.gmv, 0)::DOUBLE AS week_change,
       (SELECT sum(gmv) FROM days m WHERE m.dt BETWEEN date_trunc('month', d.dt) AND d.dt)::DECIMAL(20, 2)
           AS gmv_month_to_date
FROM days d LEFT JOIN days y ON y.dt = d.dt - 1 LEFT JOIN days w ON w.dt = d.dt - 7
