SELECT line_id, goods_id, num, goods_name, article_no FROM trade_lines JOIN goods USING (goods_id)
