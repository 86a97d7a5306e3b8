SELECT log_id, CAST(timezone('UTC', any_value(logged_at)) AS DATE) AS log_date, any_value(logged_at) AS logged_at,
       any_value(ingested_at) AS ingested_at, any_value(customer_id) AS customer_id, count(*)::BIGINT AS copies,
       (epoch_us(any_value(ingested_at)) - epoch_us(any_value(logged_at))) > 3600000000 AS late
FROM prediction_logs GROUP BY log_id
