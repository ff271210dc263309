SELECT * REPLACE (NULL::VARCHAR AS msg_app_key), DATE '2018-07-01' AS snapshot_day FROM merchants
