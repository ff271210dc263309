SELECT trade_id, (pay_time::DATE - creation_time::DATE)::INT AS days_to_pay FROM trades WHERE pay_time IS NOT NULL
