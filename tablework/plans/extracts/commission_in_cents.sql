SELECT entry_id, commission, round(commission, 2)::DECIMAL(17,2) AS payable FROM settlements WHERE kind = 'commission'
