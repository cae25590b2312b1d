SELECT row_no, rotulo, @clean(rotulo) AS cleaned FROM licences
