SELECT *, occurrences > 1 AS repeated, coalesce(owner_date <> run_date, false) AS foreign_day
FROM ($key_uses) WHERE repeated OR foreign_day
