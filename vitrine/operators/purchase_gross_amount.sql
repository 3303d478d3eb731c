-- Gross amount of each purchase in its own currency.
SELECT DISTINCT purchase_id, currency, CAST(coalesce(total_value, base_value + coalesce(costs.vat, 0) + coalesce(costs.interest, 0)) AS DECIMAL(38,2)) AS gross_amount FROM purchases
