-- uses: staged_transactions, user_brands
SELECT event_date_time::DATE AS date, loyalty_card_id, user_id, t.loyalty_plan_name, spend_amount,
       loyalty_plan_company, brand
FROM staged_transactions t LEFT JOIN dim_loyalty_card USING (loyalty_card_id) LEFT JOIN user_brands USING (user_id)
