SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, year(day)::INT AS year,
       quarter(day)::INT AS quarter, month(day)::INT AS month, strftime(day, '%B') AS month_name,
       strftime(day, '%d')::INT AS day_of_month, (isodow(day) % 7 + 1)::INT AS day_of_week,
       strftime(day, '%A') AS day_name, isodow(day) >= 6 AS is_weekend
FROM calendar_day
