WITH pieces AS (
    SELECT machine_key, day, greatest(started_at, day::TIMESTAMP) AS since, least(ended_at, (day + 1)::TIMESTAMP) AS until
    FROM (SELECT machine_key, started_at, ended_at, unnest([day, day + 1]) AS day FROM {{stop_spans}})
    WHERE since < until
), stretches AS (
    SELECT machine_key, day, edge, lead(edge) OVER (PARTITION BY machine_key, day ORDER BY edge) AS next_edge
    FROM (SELECT DISTINCT machine_key, day, unnest([since, until]) AS edge FROM pieces)
), covered AS (
    SELECT machine_key, day, sum(date_diff('second', edge, next_edge)) AS seconds
    FROM stretches s
    WHERE EXISTS (FROM pieces p WHERE p.machine_key = s.machine_key AND p.day = s.day AND since <= edge AND edge < until)
    GROUP BY ALL
)
SELECT machine_key, day, idle_s, coalesce(seconds, 0)::BIGINT AS covered_s,
       greatest(idle_s - covered_s, 0) AS unexplained_s, greatest(covered_s - idle_s, 0) AS excess_s,
       least(covered_s, idle_s) / nullif(idle_s, 0) AS explained_share
FROM (SELECT machine_key, day, sum(greatest(process_s - net_s, 0)) AS idle_s FROM {{kept_lots}} GROUP BY ALL)
LEFT JOIN covered USING (machine_key, day)
