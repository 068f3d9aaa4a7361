SELECT day::DATE AS real_date, f.real_date AS original_date, state, municipality, facility, patient_id, val
FROM indicator_facts f
JOIN generate_series(DATE '2021-12-01', DATE '2021-12-31', INTERVAL 1 DAY) AS days(day) ON f.real_date <= day
WHERE field = 'vaccinated'
