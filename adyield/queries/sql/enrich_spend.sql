-- uses: priced_rows
SELECT ingest_order, ad_platform, amount_spent FROM priced_rows
