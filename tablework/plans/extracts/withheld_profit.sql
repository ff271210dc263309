SELECT entry_id, merchant_id, state, amount, is_show, is_self FROM settlements
WHERE kind = 'profit' AND delete_flag = 0 AND amount > 0 AND state <> 5 AND NOT (is_show = 1 AND is_self = 0)
