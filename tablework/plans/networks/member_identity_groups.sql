WITH RECURSIVE links AS (
    SELECT a.member_id, b.member_id AS other FROM members a JOIN members b USING (phone)
    WHERE phone NOT IN ('', '00000000000')
    UNION
    SELECT a.member_id, b.member_id FROM members a JOIN members b USING (open_id) WHERE open_id <> ''
),
reached AS (
    SELECT member_id, member_id AS origin FROM members
    UNION
    SELECT other, origin FROM reached JOIN links USING (member_id) WHERE origin < other
)
SELECT member_id, group_id, count(*) OVER person AS group_size,
       ifnull(min(member_id) FILTER (app_shop_no > 0) OVER person, group_id) AS preferred_id
FROM (SELECT member_id, min(origin) AS group_id FROM reached GROUP BY 1) JOIN members USING (member_id)
WINDOW person AS (PARTITION BY group_id)
