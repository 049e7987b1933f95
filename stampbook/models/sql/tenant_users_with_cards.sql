-- uses: tenant_card_changes, report_days
SELECT date, brand, count(DISTINCT external_user_ref) AS total_lc_users_count
FROM tenant_card_changes JOIN report_days ON date >= day AND date < next_day
WHERE event = 'LC_REGISTER'
GROUP BY ALL
