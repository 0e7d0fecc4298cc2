-- Reference definition of clean_movements: typed and flagged ledger rows, sign rules first.
CREATE OR REPLACE TEMP VIEW clean_movements AS
WITH typed AS (
    SELECT sw_norm(movement_id_raw) AS movement_id, sw_ts_day_first(movement_timestamp_raw) AS movement_timestamp,
           sw_id(sku_id_raw) AS sku_id, sw_id(from_warehouse_id_raw) AS from_warehouse_id,
           sw_id(to_warehouse_id_raw) AS to_warehouse_id, sw_norm(movement_type_raw) AS movement_type,
           sw_int(quantity_raw) AS quantity, sw_ref(reference_id_raw) AS reference_id,
           sw_ref(transfer_id_raw) AS transfer_id, sw_norm(source_system) AS source_system,
           sw_ts_zoneless(record_updated_at) AS record_updated_at,
           sw_ts_zoneless(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_inventory_movements
), flagged AS (
    SELECT *, CASE
        WHEN movement_type IN ('SALE', 'TRANSFER_OUT', 'DAMAGE') AND quantity > 0 THEN 'INVALID_POSITIVE_QUANTITY'
        WHEN movement_type IN ('OPENING_BALANCE', 'RECEIPT', 'TRANSFER_IN', 'RETURN') AND quantity < 0
            THEN 'INVALID_NEGATIVE_QUANTITY'
        WHEN sw_missing(movement_id) THEN 'INVALID_OR_MISSING_MOVEMENT_ID'
        WHEN movement_timestamp IS NULL THEN 'INVALID_OR_MISSING_MOVEMENT_TIMESTAMP'
        WHEN sku_id IS NULL THEN 'INVALID_OR_MISSING_SKU_ID'
        WHEN movement_type IS NULL THEN 'INVALID_OR_MISSING_MOVEMENT_TYPE'
        WHEN quantity IS NULL THEN 'INVALID_OR_MISSING_QUANTITY'
        WHEN ingestion_timestamp IS NULL THEN 'INVALID_OR_MISSING_CLEAN_INGESTION_TIMESTAMP'
        WHEN batch_id IS NULL THEN 'INVALID_OR_MISSING_CLEAN_BATCH_ID'
    END AS exception_reason
    FROM typed
)
SELECT movement_id, movement_timestamp, sku_id, from_warehouse_id, to_warehouse_id, movement_type, quantity,
       reference_id, transfer_id, source_system, record_updated_at, ingestion_timestamp, batch_id,
       exception_reason IS NULL AS is_valid_record, exception_reason
FROM flagged;
