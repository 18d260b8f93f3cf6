SELECT * FROM stand_ins
