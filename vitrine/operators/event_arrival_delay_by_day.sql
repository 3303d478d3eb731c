-- Events, late events and largest delay per arrival day.
WITH e AS (SELECT DISTINCT event_id, occurred_at, received_at FROM customer_events)
SELECT CAST(received_at AS DATE) AS received_date, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE epoch_us(received_at) - epoch_us(occurred_at) > 3600000000) AS late_events,
       max(CAST(trunc((epoch_us(received_at) - epoch_us(occurred_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM e GROUP BY CAST(received_at AS DATE)
