-- Reference definition of clean_fulfillments: typed and flagged, month-first dates, every row kept.
CREATE OR REPLACE TEMP VIEW clean_fulfillments AS
WITH typed AS (
    SELECT sw_norm(order_id_raw) AS order_id, sw_int(order_line_raw) AS order_line,
           sw_ts_month_first(event_timestamp_raw) AS event_timestamp, sw_norm(warehouse_id_raw) AS warehouse_id,
           sw_norm(event_type_raw) AS event_type, sw_int(qty_raw) AS qty, sw_norm(source_system) AS source_system,
           sw_ts_month_first(record_updated_at) AS record_updated_at,
           sw_ts_month_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_fulfillment_events
), flagged AS (
    SELECT *, CASE
        WHEN sw_missing(order_id) THEN 'MISSING_ORDER_ID'
        WHEN order_line IS NULL THEN 'INVALID_ORDER_LINE'
        WHEN qty IS NULL THEN 'INVALID_QUANTITY'
        WHEN event_timestamp IS NULL THEN 'MISSING_EVENT_TIMESTAMP'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
    END AS exception_reason
    FROM typed
)
SELECT order_id, order_line, event_timestamp, warehouse_id, event_type, qty, source_system, record_updated_at,
       ingestion_timestamp, batch_id, exception_reason IS NULL AS is_valid_record, exception_reason
FROM flagged;
