-- Share of non-bump purchases that received an order bump, per order month.
WITH p AS (SELECT DISTINCT purchase_id, order_date, bump_type, parent_id FROM purchases),
bumps AS (SELECT * FROM p WHERE bump_type IS NOT NULL AND parent_id IS NOT NULL),
main AS (SELECT * FROM p WHERE NOT (bump_type IS NOT NULL AND parent_id IS NOT NULL)),
m AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS purchases,
             count(*) FILTER (WHERE purchase_id IN (SELECT parent_id FROM bumps)) AS with_bump
      FROM main GROUP BY 1),
b AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS n FROM bumps GROUP BY 1)
SELECT m.order_month, m.purchases, m.with_bump, m.with_bump / m.purchases AS attach_rate,
       coalesce(b.n, 0) AS bump_purchases
FROM m LEFT JOIN b USING (order_month)
