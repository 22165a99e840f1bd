SELECT standard_key, count(*) AS n_lots, gph, quantile_cont(speed, 0.25) AS p25_gph,
       quantile_cont(speed, 0.5) AS median_gph, quantile_cont(speed, 0.75) AS p75_gph, median_gph / gph AS ratio,
       CASE WHEN round(ratio, 9) < 0.7 THEN 'too_high' WHEN round(ratio, 9) > 1.05 THEN 'too_low' ELSE 'plausible' END
           AS verdict
FROM (
    SELECT standard_key, gph, qty / mul / (net_s / 3600) AS speed
    FROM {{kept_lots}} JOIN {{dedupe_standards}} USING (standard_key)
    WHERE usable
)
GROUP BY standard_key, gph
HAVING count(*) >= 5
