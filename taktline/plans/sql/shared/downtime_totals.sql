SELECT production_key, sum(stop_s) AS stop_s FROM {{kept_stops}} GROUP BY ALL
