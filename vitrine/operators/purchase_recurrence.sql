-- Billing-cycle id and number of each purchase.
SELECT DISTINCT purchase_id, recurrence.recurrence_id AS recurrency_id,
       recurrence.recurrence_number AS recurrency_number
FROM purchases
