SELECT member_id, nick FROM members
WHERE member_id IN (SELECT member_id FROM trades WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time IS NOT NULL)
