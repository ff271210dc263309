SELECT goods_id, strlen(goods_name)::INT AS name_bytes, length(goods_name)::INT AS name_chars FROM goods
