-- Day and currency pairs with more than one distinct rate.
SELECT rate_date, from_currency, to_currency, count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM exchange_rates GROUP BY rate_date, from_currency, to_currency HAVING count(DISTINCT rate) >= 2
