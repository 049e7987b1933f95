-- uses: voucher_attribution, user_brands
SELECT v.* REPLACE (if(channel = 'APP_B', brand, channel) AS channel, md5(voucher_code) AS voucher_code)
FROM voucher_attribution v LEFT JOIN user_brands USING (user_id)
