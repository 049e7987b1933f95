-- uses: account_links
WITH RECURSIVE connected(member, user_id) AS (
    SELECT user_id, user_id
    FROM (SELECT user_id FROM fact_user UNION SELECT user_id FROM dim_loyalty_card_active_scd
          UNION SELECT user_id FROM fact_transaction)
    WHERE user_id IS NOT NULL
    UNION
    SELECT member, neighbour FROM connected JOIN account_links USING (user_id)
)
SELECT user_id, min(member) AS household_id, count(*) AS household_size FROM connected GROUP BY user_id
