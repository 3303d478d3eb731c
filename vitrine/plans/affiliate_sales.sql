-- Per affiliate, purchases, buyers, new buyers and BRL value of its affiliations in the study window.
WITH rates AS (SELECT DISTINCT rate_date, from_currency, rate FROM exchange_rates WHERE to_currency = 'BRL'),
priced AS (SELECT p.purchase_id, min(coalesce(p.total_value, p.base_value + coalesce(p.costs.vat, 0) + coalesce(p.costs.interest, 0))
                  * CASE WHEN p.currency = 'BRL' THEN 1 ELSE r.rate END) AS gmv
           FROM purchases p LEFT JOIN rates r ON r.rate_date = p.release_date AND r.from_currency = p.currency
           GROUP BY p.purchase_id),
sold AS (SELECT DISTINCT purchase_id, buyer_id, buyer_bucket, affiliation_id, ordered_at FROM purchases
         WHERE released_at BETWEEN TIMESTAMP '2021-07-01' AND TIMESTAMP '2022-06-30' AND ordered_at >= TIMESTAMP '2021-07-01'),
firsts AS (SELECT purchase_id FROM sold JOIN accounts a ON a.user_id = buyer_id AND a.user_bucket = buyer_bucket
           WHERE a.created_at >= TIMESTAMP '2021-07-01'
           QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY ordered_at, purchase_id) = 1)
SELECT f.affiliate_id, count(DISTINCT affiliation_id) AS affiliations, count(*) AS purchases,
       count(DISTINCT buyer_id) AS buyers, count(*) FILTER (WHERE purchase_id IN (FROM firsts)) AS new_buyers,
       CAST(sum(gmv) AS DECIMAL(38,8)) AS gmv_brl
FROM sold JOIN affiliations f USING (affiliation_id) JOIN priced USING (purchase_id)
WHERE f.affiliate_id IS NOT NULL GROUP BY 1
