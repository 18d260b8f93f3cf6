SELECT * FROM silver_history
