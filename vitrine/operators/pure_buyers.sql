-- Accounts whose single grant is the buyer role.
SELECT user_id, user_bucket, true AS pure_buyer FROM (
  SELECT user_id, user_bucket, unnest(roles).role_id AS role_id, len(roles) AS n FROM accounts
) WHERE n = 1 AND role_id = 1
