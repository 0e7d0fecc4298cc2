-- Reference definition of clean_sales: typed, flagged, newest state per order line.
CREATE OR REPLACE TEMP VIEW clean_sales AS
WITH typed AS (
    SELECT sw_id(order_id_raw) AS order_id, sw_int(order_line_raw) AS order_line,
           sw_ts_day_first(order_timestamp_raw) AS order_timestamp, sw_id(sku_id_raw) AS sku_id,
           sw_id(warehouse_id_raw) AS warehouse_id, sw_int(ordered_qty_raw) AS ordered_qty,
           sw_int(fulfilled_qty_raw) AS fulfilled_qty, sw_money(unit_price_foreign_raw) AS unit_price_foreign,
           sw_money(discount_amount_foreign_raw) AS discount_amount_foreign,
           sw_norm(currency_code_raw) AS currency_code, sw_norm(status_raw) AS status,
           sw_blank(cancel_reason_raw) AS cancel_reason,
           sw_ts_day_first(customer_promised_delivery_date_raw) AS customer_promised_delivery_date,
           sw_norm(source_system) AS source_system, sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_sales_orders
), flagged AS (
    SELECT *, CASE
        WHEN sw_missing(order_id) THEN 'MISSING_ORDER_ID'
        WHEN order_line IS NULL THEN 'INVALID_ORDER_LINE'
        WHEN order_timestamp IS NULL THEN 'MISSING_ORDER_TIMESTAMP'
        WHEN sw_missing(sku_id) THEN 'MISSING_SKU_ID'
        WHEN warehouse_id = '' THEN 'MISSING_WAREHOUSE_ID'
        WHEN ordered_qty IS NULL THEN 'INVALID_ORDERED_QUANTITY'
        WHEN fulfilled_qty IS NULL THEN 'INVALID_FULFILLED_QUANTITY'
        WHEN unit_price_foreign IS NULL THEN 'INVALID_UNIT_PRICE'
        WHEN discount_amount_foreign IS NULL THEN 'INVALID_DISCOUNT_AMOUNT'
        WHEN sw_missing(currency_code) THEN 'MISSING_CURRENCY_CODE'
        WHEN sw_missing(status) THEN 'MISSING_STATUS'
        WHEN customer_promised_delivery_date IS NULL THEN 'MISSING_CUSTOMER_PROMISED_DELIVERY_DATE'
        WHEN sw_missing(source_system) THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN sw_missing(batch_id) THEN 'MISSING_BATCH_ID'
        WHEN status = 'CANCELLED' AND fulfilled_qty > 0 THEN 'INVALID_FULFILLED_CANCELLED_ORDER'
    END AS exception_reason
    FROM typed
), ranked AS (
    SELECT *, exception_reason IS NULL AS is_valid_record,
           row_number() OVER (PARTITION BY order_id, order_line ORDER BY record_updated_at DESC NULLS LAST,
               order_timestamp NULLS FIRST, sku_id NULLS FIRST, warehouse_id NULLS FIRST, ordered_qty NULLS FIRST,
               fulfilled_qty NULLS FIRST, unit_price_foreign NULLS FIRST, discount_amount_foreign NULLS FIRST,
               currency_code NULLS FIRST, status NULLS FIRST, cancel_reason NULLS FIRST,
               customer_promised_delivery_date NULLS FIRST, source_system NULLS FIRST,
               ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST, exception_reason NULLS FIRST) AS rn
    FROM flagged
)
SELECT order_id, order_line, order_timestamp, sku_id, warehouse_id, ordered_qty, fulfilled_qty,
       unit_price_foreign, discount_amount_foreign, currency_code, status, cancel_reason,
       customer_promised_delivery_date, source_system, record_updated_at, ingestion_timestamp, batch_id,
       is_valid_record, exception_reason
FROM ranked WHERE rn = 1;
