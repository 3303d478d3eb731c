-- Latest version of each purchase.
WITH h AS (SELECT DISTINCT purchase_id, transaction_code, buyer_id, status, ordered_at, released_at, updated_at
           FROM purchase_history),
r AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status ASC NULLS LAST,
        buyer_id ASC NULLS LAST, released_at ASC NULLS LAST, transaction_code ASC NULLS LAST,
        ordered_at ASC NULLS LAST) AS rn FROM h)
SELECT purchase_id, transaction_code, buyer_id, status, ordered_at, released_at, updated_at FROM r WHERE rn = 1
