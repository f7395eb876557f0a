SELECT DISTINCT date, day FROM parsed
