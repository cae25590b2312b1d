SELECT * FROM terraces
