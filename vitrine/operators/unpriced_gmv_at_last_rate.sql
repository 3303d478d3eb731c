WITH p AS (
  SELECT DISTINCT purchase_id, currency, release_date,
    CAST(coalesce(total_value, base_value + coalesce(costs.vat, 0) + coalesce(costs.interest, 0)) AS decimal(20,2)) AS gross_amount
  FROM purchases
  WHERE released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00'
    AND ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND currency <> 'BRL'
), r AS (
  SELECT from_currency, rate_date, min(rate) AS rate FROM exchange_rates WHERE to_currency = 'BRL' GROUP BY ALL
)
SELECT purchase_id, currency, release_date, CAST(gross_amount AS decimal(38,2)) AS gross_amount, e.rate_date, e.rate,
  CAST(gross_amount * e.rate AS decimal(38,8)) AS gmv_value_brl
FROM p LEFT JOIN r AS e ON e.from_currency = p.currency AND e.rate_date = (
  SELECT max(x.rate_date) FROM r AS x WHERE x.from_currency = p.currency AND x.rate_date < p.release_date)
WHERE NOT EXISTS (SELECT 1 FROM r AS s WHERE s.from_currency = p.currency AND s.rate_date = p.release_date)
