-- Status-to-status moves between consecutive versions of each purchase.
WITH h AS (SELECT DISTINCT * FROM purchase_history),
o AS (SELECT purchase_id, status AS from_status,
        lead(status) OVER w AS to_status, lead(purchase_id) OVER w AS nxt
      FROM h WINDOW w AS (PARTITION BY purchase_id ORDER BY updated_at ASC NULLS LAST, status ASC NULLS LAST,
        buyer_id ASC NULLS LAST, released_at ASC NULLS LAST, transaction_code ASC NULLS LAST, ordered_at ASC NULLS LAST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT purchase_id) AS purchases
FROM o WHERE nxt IS NOT NULL GROUP BY from_status, to_status
