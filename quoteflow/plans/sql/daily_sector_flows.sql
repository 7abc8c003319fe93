-- Breadth, mean change and turnover share per date and sector valid on that date.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), last_quotes AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, code
        ORDER BY ts DESC NULLS LAST, fetched_at DESC NULLS LAST, name DESC NULLS LAST, price DESC NULLS LAST,
                 change_amt DESC NULLS LAST, change_pct DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST,
                 prev_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 volume DESC NULLS LAST, amount DESC NULLS LAST) = 1
), closing AS (
    SELECT snapshot_date, code, CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END AS change_pct,
        CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount
    FROM last_quotes
), assigned AS (
    SELECT c.*, nullif(trim(s.sector), '') AS sector
    FROM closing c LEFT JOIN security_sectors s ON s.code = c.code AND s.valid_from <= c.snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY c.snapshot_date, c.code
        ORDER BY s.valid_from DESC NULLS LAST, s.landed_at DESC NULLS LAST, s.sector DESC NULLS LAST) = 1
), sectors AS (
    SELECT snapshot_date, sector, count(*) AS n_securities,
        count(*) FILTER (WHERE change_pct > 0) AS up_count, count(*) FILTER (WHERE change_pct < 0) AS down_count,
        CAST(sign(sum(round(change_pct * 100000000)::HUGEINT)) * ((abs(sum(round(change_pct * 100000000)::HUGEINT)) * 2 + count(change_pct) * 1000000) // (2 * count(change_pct) * 1000000)) AS DOUBLE) / 100 AS avg_change,
        coalesce(round(sum(amount::DECIMAL(24,8)), 3)::VARCHAR::DOUBLE, 0) AS amount
    FROM assigned GROUP BY snapshot_date, sector
), dates AS (
    SELECT snapshot_date, sum(amount) AS total, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous,
        lag(sum(amount)) OVER (ORDER BY snapshot_date) AS previous_total
    FROM sectors GROUP BY snapshot_date
)
SELECT s.*, s.amount / nullif(d.total, 0) * 100 AS amount_share,
    s.amount / nullif(d.total, 0) * 100 - coalesce(p.amount, 0) / nullif(d.previous_total, 0) * 100 AS share_change
FROM sectors s JOIN dates d USING (snapshot_date)
LEFT JOIN sectors p ON p.snapshot_date = d.previous AND p.sector IS NOT DISTINCT FROM s.sector
