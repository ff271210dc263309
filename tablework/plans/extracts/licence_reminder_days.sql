SELECT merchant_id, expired_time::DATE - 1 AS remind_on, expired_time::DATE + 1 AS closed_from
FROM merchants WHERE expired_time IS NOT NULL
