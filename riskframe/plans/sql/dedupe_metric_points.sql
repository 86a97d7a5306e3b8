SELECT point_id, any_value(metric_ts) AS metric_ts, any_value(metric_name) AS metric_name,
       any_value(dimension_value) AS dimension_value, any_value(value) AS value,
       floor((epoch_us(any_value(received_at)) - epoch_us(any_value(metric_ts))) / 1000000)::BIGINT AS lateness_seconds,
       count(*)::BIGINT AS copies
FROM metric_points GROUP BY point_id
