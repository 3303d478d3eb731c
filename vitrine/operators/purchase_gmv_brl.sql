-- BRL GMV of each in-window purchase, one row per distinct same-day rate.
WITH p AS (SELECT DISTINCT purchase_id, currency, release_date, coalesce(total_value, base_value + coalesce(costs.vat, 0) + coalesce(costs.interest, 0)) AS g FROM purchases WHERE released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND ordered_at >= TIMESTAMP '2021-07-01 00:00:00'),
r AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
j AS (SELECT p.*, CASE WHEN p.currency = 'BRL' THEN CAST(1 AS DECIMAL(12,6)) ELSE r.rate END AS rate
      FROM p LEFT JOIN r ON p.currency <> 'BRL' AND r.rate_date = p.release_date AND r.from_currency = p.currency)
SELECT purchase_id, currency, release_date, CAST(g AS DECIMAL(38,2)) AS gross_amount, rate,
       CAST(g * rate AS DECIMAL(38,8)) AS gmv_value_brl
FROM j
