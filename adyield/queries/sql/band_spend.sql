-- uses: silver_job
SELECT ingest_order, amount_spent, spending_tier FROM silver_job
