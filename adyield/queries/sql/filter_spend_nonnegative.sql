-- uses: priced_rows
SELECT ingest_order, amount_spent FROM priced_rows WHERE amount_spent >= 0
