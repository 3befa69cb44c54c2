SELECT date_trunc('month', max(snapshot_date))::DATE AS day FROM opportunity_snapshots
