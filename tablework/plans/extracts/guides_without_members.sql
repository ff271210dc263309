SELECT guide_id, guide_no FROM guides WHERE guide_no NOT IN (SELECT guide_no FROM members WHERE guide_no IS NOT NULL)
