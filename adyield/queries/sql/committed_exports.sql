-- uses: committed_runs
SELECT * FROM ad_snapshots JOIN committed_runs USING (run_ts)
