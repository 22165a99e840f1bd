SELECT machine_key, upper(reason) AS reason_key, count(*) AS n_stops, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM {{typed_stops}}
GROUP BY machine_key, reason_key
QUALIFY n_stops * 500 >= n_total
