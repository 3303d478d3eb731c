-- Purchases whose affiliation is in the affiliation table.
SELECT DISTINCT purchase_id, affiliation_id, buyer_id, transaction_code, ordered_at, status
FROM purchases WHERE affiliation_id IN (SELECT affiliation_id FROM affiliations)
