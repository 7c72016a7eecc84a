-- uses: priced_rows
SELECT ingest_order, conversion, conversion_value FROM priced_rows
