-- Release days and currencies of in-window purchases without a rate into BRL.
WITH p AS (SELECT DISTINCT purchase_id, currency, release_date FROM purchases
           WHERE released_at BETWEEN TIMESTAMP '2021-07-01 00:00:00' AND TIMESTAMP '2022-06-30 00:00:00' AND ordered_at >= TIMESTAMP '2021-07-01 00:00:00' AND currency IS NOT NULL AND currency <> 'BRL')
SELECT release_date, currency, count(*) AS purchases FROM p
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.to_currency = 'BRL' AND r.rate_date = p.release_date
                  AND r.from_currency = p.currency)
GROUP BY release_date, currency
