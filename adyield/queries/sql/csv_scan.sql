-- uses: export_records
SELECT * EXCLUDE (ingest_order) FROM export_records
