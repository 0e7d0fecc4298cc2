-- Reference definition of clean_shipments (every row kept) and clean_shipments_dedup (newest per shipment and PO).
CREATE OR REPLACE TEMP VIEW clean_shipments AS
WITH typed AS (
    SELECT sw_id(shipment_id_raw) AS shipment_id, sw_id(po_id_raw) AS po_id, sw_id(tracking_id_raw) AS tracking_id,
           sw_id(carrier_id_raw) AS carrier_id, sw_ts_day_first(supplier_handover_date_raw) AS supplier_handover_date,
           sw_ts_day_first(ship_date_raw) AS ship_date, sw_ts_day_first(expected_arrival_date_raw) AS expected_arrival_date,
           sw_id(destination_warehouse_id_raw) AS destination_warehouse_id, sw_id(source_system) AS source_system,
           sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_inbound_shipments
), flagged AS (
    SELECT *, CASE
        WHEN sw_missing(shipment_id) THEN 'MISSING_SHIPMENT_ID'
        WHEN sw_missing(po_id) THEN 'MISSING_PO_ID'
        WHEN sw_missing(tracking_id) THEN 'MISSING_TRACKING_ID'
        WHEN sw_missing(carrier_id) THEN 'MISSING_CARRIER_ID'
        WHEN supplier_handover_date IS NULL THEN 'MISSING_SUPPLIER_HANDOVER_DATE'
        WHEN ship_date IS NULL THEN 'MISSING_SHIP_DATE'
        WHEN expected_arrival_date IS NULL THEN 'MISSING_EXPECTED_ARRIVAL_DATE'
        WHEN sw_missing(destination_warehouse_id) THEN 'MISSING_DESTINATION_WAREHOUSE_ID'
        WHEN sw_missing(source_system) THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN sw_missing(batch_id) THEN 'MISSING_BATCH_ID'
        WHEN expected_arrival_date < ship_date THEN 'INVALID_TIMETRAVEL_ARRIVAL'
        WHEN ship_date < supplier_handover_date THEN 'INVALID_TIMETRAVEL_SHIP_DATE'
    END AS exception_reason
    FROM typed
)
SELECT shipment_id, po_id, tracking_id, carrier_id, supplier_handover_date, ship_date, expected_arrival_date,
       destination_warehouse_id, source_system, record_updated_at, ingestion_timestamp, batch_id,
       exception_reason IS NULL AS is_valid_record, exception_reason
FROM flagged;

CREATE OR REPLACE TEMP VIEW clean_shipments_dedup AS
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id, po_id ORDER BY record_updated_at DESC NULLS LAST,
               tracking_id NULLS FIRST, carrier_id NULLS FIRST, supplier_handover_date NULLS FIRST,
               ship_date NULLS FIRST, expected_arrival_date NULLS FIRST, destination_warehouse_id NULLS FIRST,
               source_system NULLS FIRST, ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST,
               is_valid_record NULLS FIRST, exception_reason NULLS FIRST) AS rn
    FROM clean_shipments
) WHERE rn = 1;
