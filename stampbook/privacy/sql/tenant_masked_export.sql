-- uses: purchases, tenant_signups
SELECT event_id, strftime(event_date_time, '%Y-%m') AS export_month, event_date_time,
       md5(salt || ':' || loyalty_id) AS member_token, provider_slug, loyalty_plan_name, spend_amount, spend_currency
FROM purchases SEMI JOIN tenant_signups USING (user_id) LEFT JOIN dim_user USING (user_id)
