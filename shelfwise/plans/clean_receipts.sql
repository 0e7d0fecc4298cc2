-- Reference definition of clean_receipts: newest state per receipt and item, then the PO cross-check.
CREATE OR REPLACE TEMP VIEW clean_receipts AS
WITH typed AS (
    SELECT sw_id(receipt_id_raw) AS receipt_id, sw_id(po_id_raw) AS po_id, sw_id(sku_id_raw) AS sku_id,
           sw_id(warehouse_id_raw) AS warehouse_id, sw_ts_day_first(actual_receipt_date_raw) AS actual_receipt_date,
           sw_ts_day_first(putaway_date_raw) AS putaway_date, sw_int(received_qty_raw) AS received_qty,
           sw_int(rejected_qty_raw) AS rejected_qty, sw_norm(wms_bin_location_raw) AS wms_bin_location,
           sw_norm(source_system) AS source_system, sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_goods_receipts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, sku_id ORDER BY record_updated_at DESC NULLS LAST,
               po_id NULLS FIRST, warehouse_id NULLS FIRST, actual_receipt_date NULLS FIRST, putaway_date NULLS FIRST,
               received_qty NULLS FIRST, rejected_qty NULLS FIRST, wms_bin_location NULLS FIRST,
               source_system NULLS FIRST, ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST) AS rn
    FROM typed
), latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
checked AS (
    SELECT r.*, coalesce(
        CASE
            WHEN sw_missing(r.receipt_id) THEN 'MISSING_RECEIPT_ID'
            WHEN sw_missing(r.po_id) THEN 'MISSING_PO_ID'
            WHEN sw_missing(r.sku_id) THEN 'MISSING_SKU_ID'
            WHEN sw_missing(r.warehouse_id) THEN 'MISSING_WAREHOUSE_ID'
            WHEN r.actual_receipt_date IS NULL THEN 'MISSING_ACTUAL_RECEIPT_DATE'
            WHEN r.putaway_date IS NULL THEN 'MISSING_PUTAWAY_DATE'
            WHEN r.received_qty IS NULL THEN 'INVALID_RECEIVED_QUANTITY'
            WHEN r.rejected_qty IS NULL THEN 'INVALID_REJECTED_QUANTITY'
            WHEN sw_missing(r.wms_bin_location) THEN 'MISSING_WMS_BIN_LOCATION'
            WHEN sw_missing(r.source_system) THEN 'MISSING_SOURCE_SYSTEM'
            WHEN r.record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
            WHEN r.ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
            WHEN sw_missing(r.batch_id) THEN 'MISSING_BATCH_ID'
        END,
        CASE
            WHEN p.po_id IS NULL THEN 'ORPHAN_RECEIPT'
            WHEN r.actual_receipt_date < p.po_date THEN 'TIMETRAVEL_RECEIPT'
            WHEN r.received_qty < 0 THEN 'INVALID_NEGATIVE_RECEIVED_QTY'
            WHEN r.rejected_qty < 0 THEN 'INVALID_NEGATIVE_REJECTED_QTY'
            WHEN r.putaway_date < r.actual_receipt_date THEN 'TIMETRAVEL_PUTAWAY_BEFORE_RECEIPT'
        END) AS exception_reason
    FROM latest r LEFT JOIN clean_purchase_orders p ON r.po_id = p.po_id AND r.sku_id = p.sku_id
)
SELECT receipt_id, po_id, sku_id, warehouse_id, actual_receipt_date, putaway_date, received_qty, rejected_qty,
       wms_bin_location, source_system, record_updated_at, ingestion_timestamp, batch_id,
       exception_reason IS NULL AS is_valid_record, exception_reason
FROM checked;
