-- Reference definition of clean_snapshots: newest resend per warehouse, item and UTC day.
CREATE OR REPLACE TEMP VIEW clean_snapshots AS
WITH typed AS (
    SELECT sw_ts_day_first(snapshot_date_raw) AS snapshot_date, sw_id(warehouse_id_raw) AS warehouse_id,
           sw_id(sku_id_raw) AS sku_id, sw_int(on_hand_qty_raw) AS on_hand_qty,
           sw_int(reserved_qty_raw) AS reserved_qty, sw_int(damaged_qty_raw) AS damaged_qty,
           sw_id(source_timestamp_raw) AS source_timestamp, sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_inventory_snapshots
), flagged AS (
    SELECT *, CASE
        WHEN snapshot_date IS NULL THEN 'MISSING_SNAPSHOT_DATE'
        WHEN sw_missing(warehouse_id) THEN 'MISSING_WAREHOUSE_ID'
        WHEN sw_missing(sku_id) THEN 'MISSING_SKU_ID'
        WHEN on_hand_qty IS NULL THEN 'INVALID_ON_HAND_QUANTITY'
        WHEN reserved_qty IS NULL THEN 'INVALID_RESERVED_QUANTITY'
        WHEN damaged_qty IS NULL THEN 'INVALID_DAMAGED_QUANTITY'
        WHEN source_timestamp IS NULL THEN 'MISSING_SOURCE_TIMESTAMP'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN sw_missing(batch_id) THEN 'MISSING_BATCH_ID'
        WHEN on_hand_qty < 0 THEN 'NEGATIVE_ON_HAND_QTY'
        WHEN reserved_qty < 0 THEN 'NEGATIVE_RESERVED_QTY'
        WHEN damaged_qty < 0 THEN 'NEGATIVE_DAMAGED_QTY'
    END AS exception_reason
    FROM typed
), ranked AS (
    SELECT *, exception_reason IS NULL AS is_valid_record,
           row_number() OVER (PARTITION BY warehouse_id, sku_id, CAST(snapshot_date AS DATE)
               ORDER BY record_updated_at DESC NULLS LAST, snapshot_date NULLS FIRST, warehouse_id NULLS FIRST,
               sku_id NULLS FIRST, on_hand_qty NULLS FIRST, reserved_qty NULLS FIRST, damaged_qty NULLS FIRST,
               source_timestamp NULLS FIRST, ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST,
               exception_reason NULLS FIRST) AS rn
    FROM flagged
)
SELECT snapshot_date, warehouse_id, sku_id, on_hand_qty, reserved_qty, damaged_qty, source_timestamp,
       record_updated_at, ingestion_timestamp, batch_id, is_valid_record, exception_reason
FROM ranked WHERE rn = 1;
