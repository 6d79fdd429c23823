-- Loading ranges out of order, and one of them twice, ends like a single load.
SELECT * FROM daily_traffic
