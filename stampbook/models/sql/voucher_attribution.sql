WITH owned AS (
    SELECT *, date_issued BETWEEN valid_from AND valid_to AS at_issue,
           date_redeemed BETWEEN valid_from AND valid_to AS at_redemption
    FROM fact_voucher JOIN dim_loyalty_card_active_scd USING (loyalty_card_id)
), sides AS (
    SELECT i, r, i.at_issue AND r.at_redemption AS paired
    FROM (SELECT * FROM owned WHERE at_issue) i
    FULL JOIN (SELECT *, if(channel IS NULL, NULL, user_id) AS partner FROM owned WHERE at_redemption) r
        ON i.loyalty_card_id = r.loyalty_card_id AND i.voucher_code = r.voucher_code AND i.user_id = r.partner
)
SELECT ifnull(i.loyalty_card_id, r.loyalty_card_id) AS loyalty_card_id, ifnull(i.user_id, r.user_id) AS user_id,
       ifnull(i.channel, r.channel) AS channel, ifnull(i.state, r.state) AS state,
       ifnull(i.earn_type, r.earn_type) AS earn_type, i.voucher_code,
       ifnull(i.redemption_tracked, r.redemption_tracked) AS redemption_tracked, r.date_redeemed, i.date_issued,
       ifnull(i.expiry_date, r.expiry_date) AS expiry_date,
       if(paired, ifnull(i.time_to_redemption, r.time_to_redemption), NULL) AS time_to_redemption,
       if(paired, ifnull(i.days_valid_for, r.days_valid_for), NULL) AS days_valid_for,
       ifnull(i.days_left_on_vouchers, r.days_left_on_vouchers) AS days_left_on_vouchers,
       loyalty_plan_company, loyalty_plan_name, card.created AS loyalty_card_created
FROM sides LEFT JOIN dim_loyalty_card card ON card.loyalty_card_id = ifnull(i.loyalty_card_id, r.loyalty_card_id)
