-- Producer sign-up grants with their time.
SELECT user_id, r.granted_at AS prod_signup_datetime
FROM (SELECT user_id, unnest(roles) AS r FROM accounts) WHERE r.role_id = 186
