SELECT member_id, (DATE '2018-07-01' - creation_time::DATE)::INT AS member_days FROM members
