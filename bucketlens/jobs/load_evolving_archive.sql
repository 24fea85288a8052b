SELECT * FROM regional_log
