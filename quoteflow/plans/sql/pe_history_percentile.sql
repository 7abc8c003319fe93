-- Per market of the latest valuation landing: current P/E and its percentile in history.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM market_valuation GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), pe AS (
    SELECT v.market, CASE
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_STRPTIME(date, '%Y%m%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(date, '%Y/%m/%d')::DATE
        END AS obs_date, CASE WHEN isnan(TRY_CAST(trim(v.avg_pe) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(v.avg_pe) AS DOUBLE) END AS avg_pe
    FROM market_valuation v JOIN kept USING (snapshot_date, run_id)
    WHERE v.snapshot_date = (SELECT max(snapshot_date) FROM kept)
), valued AS (
    SELECT * FROM pe WHERE avg_pe IS NOT NULL AND obs_date IS NOT NULL
), cur AS (
    SELECT market, obs_date, avg_pe AS current_pe FROM valued
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY obs_date DESC, avg_pe DESC) = 1
)
SELECT c.market, c.obs_date, c.current_pe,
       round((100 * count(*) FILTER (WHERE v.avg_pe <= c.current_pe))::DECIMAL(38,10) / count(*), 2)::DOUBLE AS pe_percentile,
       count(*) AS n_obs
FROM valued v JOIN cur c USING (market)
GROUP BY c.market, c.obs_date, c.current_pe
