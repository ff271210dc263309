SELECT guide_id, merchant_id || '--' || guide_no || '--' || guide_name AS badge FROM guides
