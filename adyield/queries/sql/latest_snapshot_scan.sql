-- uses: committed_runs
SELECT * FROM ad_snapshots WHERE run_ts IN (SELECT run_ts FROM committed_runs WHERE recency = 1)
