live_tab AS (
    SELECT DISTINCT ON (row_no) * EXCLUDE (snapshot_id, captured_at)
    FROM live_snapshots
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM live_snapshots)
    ORDER BY row_no
)
