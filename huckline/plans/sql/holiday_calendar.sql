-- Every date of 2024-2026 for every country that has holidays, with ISO week and weekday.
WITH days AS (SELECT CAST(d AS DATE) AS calendar_date
              FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS g(d)),
     countries AS (SELECT DISTINCT country FROM public_holidays),
     names AS (SELECT country, holiday_date, min(name) AS holiday_name FROM public_holidays GROUP BY ALL)
SELECT d.calendar_date, c.country, n.holiday_name IS NOT NULL AS is_holiday, n.holiday_name,
       weekofyear(d.calendar_date)::INT AS iso_week, isodow(d.calendar_date)::INT AS iso_weekday
FROM days d CROSS JOIN countries c
LEFT JOIN names n ON n.country = c.country AND n.holiday_date = d.calendar_date
