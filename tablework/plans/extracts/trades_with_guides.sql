SELECT trade_id, guide_id, guide_no, guide_name FROM trades LEFT JOIN guides USING (guide_id)
