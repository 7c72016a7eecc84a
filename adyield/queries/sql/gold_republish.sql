-- uses: latest_snapshot_scan as ad_interactions, executive_summary
SELECT metric, value FROM executive_summary
