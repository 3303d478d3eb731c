-- Purchases, BRL GMV and unpriced purchases per release day.
WITH p AS (SELECT DISTINCT purchase_id, release_date, currency,
             coalesce(total_value, base_value + coalesce(costs.vat, 0) + coalesce(costs.interest, 0)) AS g
           FROM purchases WHERE released_at IS NOT NULL),
r AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
gm AS (SELECT p.purchase_id, any_value(p.release_date) AS release_date,
              min(p.g * CASE WHEN p.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
       FROM p LEFT JOIN r ON p.currency <> 'BRL' AND r.rate_date = p.release_date AND r.from_currency = p.currency
       GROUP BY p.purchase_id)
SELECT release_date, count(*) AS purchases, CAST(sum(gmv) AS DECIMAL(38,8)) AS gmv_brl,
       count(*) FILTER (WHERE gmv IS NULL) AS unpriced
FROM gm GROUP BY release_date
