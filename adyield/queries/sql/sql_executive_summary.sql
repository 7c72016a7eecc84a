-- uses: executive_summary
SELECT metric, value FROM executive_summary
