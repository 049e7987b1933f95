SELECT DISTINCT * FROM (
    SELECT loyalty_card_id, md5(voucher_code) AS voucher_code, date_issued, expiry_date, date_redeemed,
           (date_redeemed < date_issued) IS TRUE AS before_issue, (date_redeemed > expiry_date) IS TRUE AS after_expiry,
           EXISTS (FROM fact_voucher e WHERE e.voucher_code = v.voucher_code AND e.date_redeemed <= v.date_redeemed
                   AND (e.date_redeemed < v.date_redeemed OR e.loyalty_card_id != v.loyalty_card_id)) AS code_reused
    FROM fact_voucher v
)
WHERE before_issue OR after_expiry OR code_reused
