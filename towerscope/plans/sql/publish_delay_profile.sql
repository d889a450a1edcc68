SELECT "partition", hour, count(*) AS records, min(delay) AS min_delay,
       list_sort(list(delay))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_delay,
       list_sort(list(delay))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_delay,
       max(delay) AS max_delay, count(*) FILTER (WHERE delay > 10) AS over_10s
FROM (
    SELECT "partition", date_trunc('hour', published_at) AS hour,
           (epoch_us(published_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM decoded WHERE event_time IS NOT NULL
) GROUP BY ALL
