SELECT count(*) AS trade_count, max(trade_id) AS last_trade_id, max(sync_time) AS last_sync_time FROM trades
