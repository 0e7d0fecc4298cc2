-- Reference definition of clean_telemetry: one row per carrier event, newest per tracking id and event name.
CREATE OR REPLACE TEMP MACRO sw_json_scalar(j, path) AS
    CASE WHEN json_type(j, path) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
         THEN json_extract_string(j, path) END;

CREATE OR REPLACE TEMP VIEW clean_telemetry AS
WITH parsed AS (
    SELECT sw_id(tracking_id_raw) AS tracking_id, sw_id(shipment_id_raw) AS shipment_id,
           try_cast(carrier_payload_raw AS JSON) AS payload,
           sw_id(source_system) AS source_system, sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_carrier_telemetry
), events AS (
    SELECT p.*, sw_json_scalar(p.payload, '$.status') AS delivery_status,
           CASE WHEN json_type(p.payload, '$.events') = 'ARRAY' THEN json_extract(p.payload, '$.events[*]') END AS arr
    FROM parsed p
), flat AS (
    SELECT e.* EXCLUDE (arr, payload), u.ev, u.pos
    FROM events e
    LEFT JOIN LATERAL (
        SELECT unnest(e.arr) AS ev, unnest(range(len(e.arr))) AS pos
    ) u ON true
), typed AS (
    SELECT tracking_id, shipment_id, delivery_status,
           sw_json_scalar(ev, '$.event') AS event_name, sw_json_scalar(ev, '$.location') AS location,
           sw_json_scalar(ev, '$.exception_code') AS exception_code,
           CASE WHEN regexp_full_match(sw_json_scalar(ev, '$.epoch_time'), '-?[0-9]+')
                     AND try_cast(sw_json_scalar(ev, '$.epoch_time') AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(CAST(sw_json_scalar(ev, '$.epoch_time') AS BIGINT) * 1000000) END AS event_timestamp,
           source_system, record_updated_at, ingestion_timestamp, batch_id, pos
    FROM flat
), flagged AS (
    SELECT *, CASE
        WHEN tracking_id IS NULL THEN 'MISSING_TRACKING_ID'
        WHEN event_timestamp IS NULL THEN 'MISSING_EVENT_TIMESTAMP'
    END AS exception_reason
    FROM typed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tracking_id, event_name ORDER BY record_updated_at DESC NULLS LAST,
               event_timestamp DESC NULLS LAST, pos DESC NULLS LAST, shipment_id NULLS FIRST,
               delivery_status NULLS FIRST, location NULLS FIRST, exception_code NULLS FIRST,
               source_system NULLS FIRST, ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST,
               exception_reason NULLS FIRST) AS rn
    FROM flagged
)
SELECT tracking_id, shipment_id, delivery_status, event_name, location, exception_code, event_timestamp,
       source_system, record_updated_at, ingestion_timestamp, batch_id, exception_reason IS NULL AS is_valid_record,
       exception_reason
FROM ranked WHERE rn = 1;
