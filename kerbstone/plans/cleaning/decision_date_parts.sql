SELECT row_no, day(fecha)::INT AS dia, month(fecha)::INT AS mes, year(fecha)::INT AS anio FROM (@decision_dates)
