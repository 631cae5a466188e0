-- Every grantee with itself and each role it holds, to any depth.
WITH RECURSIVE holds (holder, held) AS (
    SELECT grantee, grantee FROM access_grants WHERE grantee IS NOT NULL
    UNION
    SELECT holder, granted
    FROM holds JOIN access_grants ON grantee = held WHERE grant_kind = 'ROLE' AND granted IS NOT NULL
)
SELECT * FROM holds
