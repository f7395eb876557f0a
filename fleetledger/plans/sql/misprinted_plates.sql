SELECT * FROM d_misprints
