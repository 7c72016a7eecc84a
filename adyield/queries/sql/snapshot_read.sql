-- uses: committed_runs
SELECT *
FROM ad_snapshots
WHERE run_ts = '20250302_061544' AND run_ts IN (SELECT run_ts FROM committed_runs)
