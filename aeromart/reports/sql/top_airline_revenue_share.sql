SELECT rank_no, airline_name, airline_iata, cents / 100 AS revenue,
       sign(cents) * sign(total) * ((20000 * abs(cents) + abs(total)) // nullif(2 * abs(total), 0)) / 100
           AS revenue_share_pct
FROM (SELECT *, sum(cents) OVER () AS total FROM ranked_airline WHERE rank_no <= 10)
