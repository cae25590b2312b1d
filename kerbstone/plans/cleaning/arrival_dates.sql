SELECT row_no, landed_at::DATE AS landed_on FROM licences_next
