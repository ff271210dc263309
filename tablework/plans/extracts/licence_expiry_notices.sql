SELECT merchant_id, account_no, strftime(expired_time, '%Y-%m-%d %H:%M:%S') AS expires_at FROM merchants
