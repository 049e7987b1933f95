-- uses: purchases
SELECT user_id, date_joined, (is_staff OR is_superuser OR is_tester) IS TRUE AS is_internal,
       (SELECT count(DISTINCT event_id) FROM fact_user WHERE user_id = u.user_id AND event_type = 'REFRESH')
           AS refreshes,
       (SELECT count(DISTINCT loyalty_card_id) FROM fact_loyalty_card_add
        WHERE user_id = u.user_id AND event_type = 'SUCCESS') AS cards_added,
       (SELECT count(*) FROM purchases WHERE user_id = u.user_id) AS transactions,
       coalesce((SELECT sum(spend_amount) FROM purchases WHERE user_id = u.user_id AND spend_currency = 'GBP'), 0)
           ::DECIMAL(28, 2) AS gbp_spend,
       (SELECT max(event_date_time) FROM purchases WHERE user_id = u.user_id) AS last_transaction,
       (SELECT provider_slug FROM purchases WHERE user_id = u.user_id AND provider_slug IS NOT NULL
        GROUP BY provider_slug ORDER BY count(*) DESC, provider_slug LIMIT 1) AS favourite_merchant
FROM dim_user u
