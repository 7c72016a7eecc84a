SELECT *, row_number() OVER (ORDER BY committed_at DESC, run_ts DESC) AS recency
FROM snapshot_runs
WHERE committed_at IS NOT NULL
