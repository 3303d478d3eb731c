-- Accounts with exactly one grant.
SELECT user_id, role_id FROM (
  SELECT user_id, unnest(roles).role_id AS role_id, len(roles) AS n FROM accounts
) WHERE n = 1
