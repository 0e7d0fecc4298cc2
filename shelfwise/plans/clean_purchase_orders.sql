-- Reference definition of clean_purchase_orders: typed, flagged, newest state per PO line.
CREATE OR REPLACE TEMP VIEW clean_purchase_orders AS
WITH typed AS (
    SELECT sw_id(po_id_raw) AS po_id, sw_int(po_line_raw) AS po_line, sw_ts_day_first(po_date_raw) AS po_date,
           sw_norm(supplier_id_raw) AS supplier_id, sw_id(sku_id_raw) AS sku_id, sw_id(warehouse_id_raw) AS warehouse_id,
           sw_int(ordered_qty_raw) AS ordered_qty, sw_money(unit_cost_foreign_raw) AS unit_cost_foreign,
           sw_norm(currency_code_raw) AS currency_code,
           sw_ts_day_first(expected_delivery_date_raw) AS expected_delivery_date,
           sw_ts_day_first(supplier_promised_ship_date_raw) AS supplier_promised_ship_date,
           sw_norm(status_raw) AS status, sw_norm(source_system) AS source_system,
           sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_purchase_orders
), flagged AS (
    SELECT *, CASE
        WHEN sw_missing(po_id) THEN 'MISSING_PO_ID'
        WHEN po_line IS NULL THEN 'INVALID_PO_LINE'
        WHEN po_date IS NULL THEN 'MISSING_PO_DATE'
        WHEN sw_missing(supplier_id) THEN 'MISSING_SUPPLIER_ID'
        WHEN sw_missing(sku_id) THEN 'MISSING_SKU_ID'
        WHEN sw_missing(warehouse_id) THEN 'MISSING_WAREHOUSE_ID'
        WHEN ordered_qty IS NULL THEN 'INVALID_ORDERED_QUANTITY'
        WHEN unit_cost_foreign IS NULL THEN 'INVALID_UNIT_COST'
        WHEN sw_missing(currency_code) THEN 'MISSING_CURRENCY_CODE'
        WHEN expected_delivery_date IS NULL THEN 'MISSING_EXPECTED_DELIVERY_DATE'
        WHEN supplier_promised_ship_date IS NULL THEN 'MISSING_PROMISED_SHIP_DATE'
        WHEN sw_missing(status) THEN 'MISSING_STATUS'
        WHEN sw_missing(source_system) THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN sw_missing(batch_id) THEN 'MISSING_BATCH_ID'
    END AS exception_reason
    FROM typed
), ranked AS (
    SELECT *, exception_reason IS NULL AS is_valid_record,
           row_number() OVER (PARTITION BY po_id, po_line ORDER BY record_updated_at DESC NULLS LAST,
               po_date NULLS FIRST, supplier_id NULLS FIRST, sku_id NULLS FIRST, warehouse_id NULLS FIRST,
               ordered_qty NULLS FIRST, unit_cost_foreign NULLS FIRST, currency_code NULLS FIRST,
               expected_delivery_date NULLS FIRST, supplier_promised_ship_date NULLS FIRST, status NULLS FIRST,
               source_system NULLS FIRST, ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST,
               exception_reason NULLS FIRST) AS rn
    FROM flagged
)
SELECT po_id, po_line, po_date, supplier_id, sku_id, warehouse_id, ordered_qty, unit_cost_foreign, currency_code,
       expected_delivery_date, supplier_promised_ship_date, status, source_system, record_updated_at,
       ingestion_timestamp, batch_id, is_valid_record, exception_reason
FROM ranked WHERE rn = 1;
