-- uses: account_links
WITH RECURSIVE reached(user_id, hops, nearest_internal_user) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM dim_user WHERE is_staff OR is_tester
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_internal_user)
    FROM reached JOIN account_links USING (user_id)
    WHERE kind <> 'person' AND neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
