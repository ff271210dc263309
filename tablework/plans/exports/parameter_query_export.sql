SELECT DISTINCT merchant_id FROM trades
WHERE merchant_id IN (
    SELECT merchant_id FROM members WHERE client_info LIKE '%iOS%Quillpos%' AND creation_time >= DATE '2018-05-27')
