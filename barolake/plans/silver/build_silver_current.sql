SELECT * FROM silver_current
