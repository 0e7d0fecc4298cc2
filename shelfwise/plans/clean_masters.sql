-- Reference definitions of clean_suppliers and clean_warehouses (strict casts fail the query).
CREATE OR REPLACE TEMP VIEW clean_suppliers AS
WITH typed AS (
    SELECT sw_id(supplier_id_raw) AS supplier_id, sw_id(supplier_name_raw) AS supplier_name,
           sw_id(country_raw) AS country, sw_norm(timezone_raw) AS timezone, sw_norm(status_raw) AS status,
           sw_norm(source_system) AS source_system, sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_supplier_master
), flagged AS (
    SELECT *, CASE
        WHEN sw_missing(supplier_id) THEN 'MISSING_SUPPLIER_ID'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
    END AS exception_reason
    FROM typed
)
SELECT supplier_id, supplier_name, country, timezone, status, source_system, record_updated_at,
       ingestion_timestamp, batch_id, exception_reason IS NULL AS is_valid_record, exception_reason
FROM flagged;

CREATE OR REPLACE TEMP VIEW clean_warehouses AS
WITH typed AS (
    SELECT sw_norm(warehouse_id_raw) AS warehouse_id, sw_norm(warehouse_name_raw) AS warehouse_name,
           sw_norm(region_raw) AS region, sw_norm(timezone_raw) AS timezone,
           CASE WHEN capacity_units_raw IS NULL THEN NULL
                WHEN regexp_full_match(sw_trim(capacity_units_raw), '[+-]?[0-9]+') THEN CAST(sw_trim(capacity_units_raw) AS BIGINT)
                ELSE error('malformed whole number in capacity_units') END AS capacity_units,
           CASE WHEN active_flag_raw IS NULL THEN NULL
                WHEN lower(sw_trim(active_flag_raw)) = 'true' THEN true
                WHEN lower(sw_trim(active_flag_raw)) = 'false' THEN false
                ELSE error('malformed boolean in active_flag') END AS active_flag,
           sw_norm(source_system) AS source_system, sw_ts_day_first(record_updated_at) AS record_updated_at,
           sw_ts_day_first(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_warehouse_master
), flagged AS (
    SELECT *, CASE
        WHEN sw_missing(warehouse_id) THEN 'MISSING_WAREHOUSE_ID'
        WHEN sw_missing(warehouse_name) THEN 'MISSING_WAREHOUSE_NAME'
    END AS exception_reason
    FROM typed
)
SELECT warehouse_id, warehouse_name, region, timezone, capacity_units, active_flag, source_system,
       record_updated_at, ingestion_timestamp, batch_id, exception_reason IS NULL AS is_valid_record, exception_reason
FROM flagged;
