FROM {{poll_outcomes}}
SELECT feed, polled_at, up,
       len(items)::INT AS coins_scraped,
       last_value(duration_s IGNORE NULLS) OVER (PARTITION BY feed ORDER BY polled_at)
           AS request_duration_s
