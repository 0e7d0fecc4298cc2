-- Reference definitions of the data-quality audits.
CREATE OR REPLACE TEMP VIEW audit_fanout AS
SELECT fact_name, clean_valid_rows, fact_rows, fact_rows - clean_valid_rows AS extra_rows FROM (
    SELECT 'fact_sales' AS fact_name, (SELECT count(*) FROM clean_sales WHERE is_valid_record) AS clean_valid_rows,
           (SELECT count(*) FROM fact_sales) AS fact_rows
    UNION ALL SELECT 'fact_purchase_orders', (SELECT count(*) FROM clean_purchase_orders WHERE is_valid_record),
           (SELECT count(*) FROM fact_purchase_orders)
    UNION ALL SELECT 'fact_movements', (SELECT count(*) FROM clean_movements WHERE is_valid_record),
           (SELECT count(*) FROM fact_movements)
    UNION ALL SELECT 'fact_receipts', (SELECT count(*) FROM clean_receipts WHERE is_valid_record),
           (SELECT count(*) FROM fact_receipts)
    UNION ALL SELECT 'fact_snapshots', (SELECT count(*) FROM clean_snapshots WHERE is_valid_record),
           (SELECT count(*) FROM fact_snapshots)
);

CREATE OR REPLACE TEMP VIEW audit_unmatched_keys AS
SELECT 'fact_sales' AS fact_name, count(*) FILTER (WHERE product_sk IS NULL) AS unmatched_rows, count(*) AS total_rows FROM fact_sales
UNION ALL SELECT 'fact_purchase_orders', count(*) FILTER (WHERE product_sk IS NULL), count(*) FROM fact_purchase_orders
UNION ALL SELECT 'fact_movements', count(*) FILTER (WHERE product_sk IS NULL), count(*) FROM fact_movements
UNION ALL SELECT 'fact_receipts', count(*) FILTER (WHERE product_sk IS NULL), count(*) FROM fact_receipts
UNION ALL SELECT 'fact_snapshots', count(*) FILTER (WHERE product_sk IS NULL), count(*) FROM fact_snapshots;

CREATE OR REPLACE TEMP VIEW audit_scd_overlaps AS
SELECT sku_id, effective_from, effective_to, next_from FROM (
    SELECT sku_id, effective_from, effective_to,
           lead(effective_from) OVER (PARTITION BY sku_id ORDER BY effective_from ASC NULLS FIRST) AS next_from
    FROM dim_product
) WHERE next_from IS NOT NULL AND (effective_to IS NULL OR effective_to >= next_from);

CREATE OR REPLACE TEMP VIEW all_quarantined AS
SELECT 'clean_sales' AS feed, exception_reason FROM clean_sales WHERE NOT is_valid_record
UNION ALL SELECT 'clean_fulfillments', exception_reason FROM clean_fulfillments WHERE NOT is_valid_record
UNION ALL SELECT 'clean_movements', exception_reason FROM clean_movements WHERE NOT is_valid_record
UNION ALL SELECT 'clean_snapshots', exception_reason FROM clean_snapshots WHERE NOT is_valid_record
UNION ALL SELECT 'clean_purchase_orders', exception_reason FROM clean_purchase_orders WHERE NOT is_valid_record
UNION ALL SELECT 'clean_receipts', exception_reason FROM clean_receipts WHERE NOT is_valid_record
UNION ALL SELECT 'clean_shipments', exception_reason FROM clean_shipments WHERE NOT is_valid_record
UNION ALL SELECT 'clean_telemetry', exception_reason FROM clean_telemetry WHERE NOT is_valid_record
UNION ALL SELECT 'clean_suppliers', exception_reason FROM clean_suppliers WHERE NOT is_valid_record
UNION ALL SELECT 'clean_warehouses', exception_reason FROM clean_warehouses WHERE NOT is_valid_record;

CREATE OR REPLACE TEMP VIEW audit_quarantine_reasons AS
SELECT feed, exception_reason, CAST(count(*) AS BIGINT) AS rows FROM all_quarantined GROUP BY ALL
ORDER BY rows DESC, feed, exception_reason NULLS FIRST;

CREATE OR REPLACE TEMP VIEW quarantine_rate_by_feed AS
WITH t AS (
    SELECT 'clean_sales' AS feed, count(*) AS total_rows, count(*) FILTER (WHERE NOT is_valid_record) AS invalid_rows FROM clean_sales
    UNION ALL SELECT 'clean_fulfillments', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_fulfillments
    UNION ALL SELECT 'clean_movements', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_movements
    UNION ALL SELECT 'clean_snapshots', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_snapshots
    UNION ALL SELECT 'clean_purchase_orders', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_purchase_orders
    UNION ALL SELECT 'clean_receipts', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_receipts
    UNION ALL SELECT 'clean_shipments', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_shipments
    UNION ALL SELECT 'clean_telemetry', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_telemetry
    UNION ALL SELECT 'clean_suppliers', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_suppliers
    UNION ALL SELECT 'clean_warehouses', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_warehouses
    UNION ALL SELECT 'clean_product', count(*), count(*) FILTER (WHERE NOT is_valid_record) FROM clean_product
)
SELECT feed, CAST(total_rows AS BIGINT) AS total_rows, CAST(invalid_rows AS BIGINT) AS invalid_rows,
       CAST(invalid_rows / total_rows AS DOUBLE) AS invalid_share
FROM t;
