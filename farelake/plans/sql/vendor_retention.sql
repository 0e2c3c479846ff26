-- How much of each vendor's feed survives cleaning, month by month: a vendor whose share
-- drops has a meter or upload problem.  Months and vendors without clean rows show 0 %.
WITH loaded AS (
    SELECT source_month, VendorID, 0 AS is_clean FROM raw.yellow_taxi_raw
    UNION ALL
    SELECT source_month, VendorID, 1 AS is_clean FROM analytics.yellow_taxi_clean
)
SELECT
    source_month,
    VendorID AS vendor_id,
    count_if(is_clean = 0) AS raw_rows,
    count_if(is_clean = 1) AS clean_rows,
    round(100.0 * count_if(is_clean = 1) / count_if(is_clean = 0), 2) AS pct_kept
FROM loaded
GROUP BY ALL
ORDER BY source_month, pct_kept, vendor_id
