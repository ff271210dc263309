SELECT member_id, client_info, creation_time FROM members WHERE contains(lower(client_info), 'ios')
