WITH areas AS (SELECT code, main_name FROM lookups WHERE kind = 'area')
SELECT merchant_id,
       (SELECT main_name FROM areas WHERE code = province_code) || '--' || (SELECT main_name FROM areas WHERE code = city_code)
           || '--' || (SELECT main_name FROM areas WHERE code = district_code) AS address
FROM merchants
