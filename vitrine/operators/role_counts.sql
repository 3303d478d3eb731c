-- Grants per listed role for every account with at least one grant.
WITH g AS (SELECT user_id, unnest(roles).role_id AS role_id FROM accounts)
SELECT user_id,
       count(*) FILTER (WHERE role_id = 1) AS has_1,
       count(*) FILTER (WHERE role_id = 144) AS has_144,
       count(*) FILTER (WHERE role_id = 2) AS has_2,
       count(*) FILTER (WHERE role_id = 3) AS has_3,
       count(*) FILTER (WHERE role_id = 177) AS has_177,
       count(*) FILTER (WHERE role_id = 186) AS has_186
FROM g GROUP BY user_id
