-- Reference definitions of clean_product, clean_product_close_open and clean_policy (version repair).
CREATE OR REPLACE TEMP VIEW product_versions_latest AS
WITH typed AS (
    SELECT sw_id(sku_id_raw) AS sku_id, sw_norm(category_raw) AS category, sw_norm(brand_raw) AS brand,
           sw_norm(pack_size_raw) AS pack_size, sw_norm(product_status_raw) AS product_status,
           sw_ts_day_first(effective_from_raw) AS effective_from, sw_ts_day_first(effective_to_raw) AS effective_to,
           sw_bool(is_current_raw) AS is_current, sw_norm(source_system) AS source_system,
           sw_ts_zoneless(record_updated_at) AS record_updated_at,
           sw_ts_zoneless(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_product_master
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id, effective_from ORDER BY record_updated_at DESC NULLS LAST,
               category NULLS FIRST, brand NULLS FIRST, pack_size NULLS FIRST, product_status NULLS FIRST,
               effective_to NULLS FIRST, is_current NULLS FIRST, source_system NULLS FIRST,
               ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST) AS rn
    FROM typed
)
SELECT * EXCLUDE (rn), lead(effective_from) OVER (PARTITION BY sku_id ORDER BY effective_from ASC NULLS FIRST)
       AS next_effective_from
FROM ranked WHERE rn = 1;

CREATE OR REPLACE TEMP VIEW clean_product AS
WITH graded AS (
    SELECT *, CASE
        WHEN effective_from IS NULL THEN 'MISSING_START_DATE'
        WHEN effective_to < effective_from THEN 'END_BEFORE_START'
        WHEN effective_to IS NOT NULL AND next_effective_from IS NOT NULL AND effective_to >= next_effective_from
            THEN 'OVERLAP'
        ELSE 'OK' END AS scd_status
    FROM product_versions_latest
)
SELECT sku_id, category, brand, pack_size, product_status, effective_from,
       CASE WHEN scd_status = 'OVERLAP' THEN next_effective_from - INTERVAL 1 SECOND ELSE effective_to END AS effective_to,
       next_effective_from, scd_status,
       CASE WHEN next_effective_from IS NOT NULL THEN false ELSE is_current END AS is_current,
       source_system, record_updated_at, ingestion_timestamp, batch_id, sku_id IS NOT NULL AS is_valid_record
FROM graded;

CREATE OR REPLACE TEMP VIEW clean_product_close_open AS
WITH graded AS (
    SELECT *, CASE
        WHEN effective_to IS NULL AND next_effective_from IS NOT NULL THEN 'OVERLAP'
        WHEN effective_from IS NULL THEN 'MISSING_START_DATE'
        WHEN effective_to < effective_from THEN 'END_BEFORE_START'
        WHEN next_effective_from IS NOT NULL AND (effective_to IS NULL OR effective_to >= next_effective_from)
            THEN 'OVERLAP'
        ELSE 'OK' END AS scd_status
    FROM product_versions_latest
)
SELECT sku_id, category, brand, pack_size, product_status, effective_from,
       CASE WHEN scd_status = 'OVERLAP' THEN next_effective_from - INTERVAL 1 SECOND ELSE effective_to END AS effective_to,
       next_effective_from, scd_status,
       CASE WHEN next_effective_from IS NOT NULL THEN false ELSE is_current END AS is_current,
       source_system, record_updated_at, ingestion_timestamp, batch_id, sku_id IS NOT NULL AS is_valid_record
FROM graded;

CREATE OR REPLACE TEMP VIEW clean_policy AS
WITH typed AS (
    SELECT sw_id(supplier_id_raw) AS supplier_id, sw_id(sku_id_raw) AS sku_id, sw_norm(warehouse_id_raw) AS warehouse_id,
           sw_int(lead_time_days_raw) AS lead_time_days, sw_dec(moq_raw) AS moq, sw_dec(reorder_point_raw) AS reorder_point,
           sw_dec(safety_stock_raw) AS safety_stock, sw_dec(unit_cost_foreign_raw) AS unit_cost_foreign,
           sw_norm(currency_code_raw) AS currency_code, sw_ts_day_first(effective_from_raw) AS effective_from,
           sw_ts_day_first(effective_to_raw) AS effective_to, sw_bool(is_current_raw) AS is_current,
           sw_norm(source_system) AS source_system, sw_ts_zoneless(record_updated_at) AS record_updated_at,
           sw_ts_zoneless(ingestion_timestamp) AS ingestion_timestamp, sw_batch(batch_id) AS batch_id
    FROM raw_sku_supplier_policy
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_id, sku_id, warehouse_id, effective_from
               ORDER BY record_updated_at DESC NULLS LAST, lead_time_days NULLS FIRST, moq NULLS FIRST,
               reorder_point NULLS FIRST, safety_stock NULLS FIRST, unit_cost_foreign NULLS FIRST,
               currency_code NULLS FIRST, effective_to NULLS FIRST, is_current NULLS FIRST,
               source_system NULLS FIRST, ingestion_timestamp NULLS FIRST, batch_id NULLS FIRST) AS rn
    FROM typed
), linked AS (
    SELECT * EXCLUDE (rn), lead(effective_from) OVER (PARTITION BY supplier_id, sku_id, warehouse_id
               ORDER BY effective_from ASC NULLS FIRST) AS next_effective_from
    FROM ranked WHERE rn = 1
), graded AS (
    SELECT *, CASE
        WHEN effective_from IS NULL THEN 'MISSING_START_DATE'
        WHEN effective_to < effective_from THEN 'END_BEFORE_START'
        WHEN effective_to IS NOT NULL AND next_effective_from IS NOT NULL AND effective_to >= next_effective_from
            THEN 'OVERLAP'
        ELSE 'OK' END AS scd_status
    FROM linked
)
SELECT supplier_id, sku_id, warehouse_id, lead_time_days, moq, reorder_point, safety_stock, unit_cost_foreign,
       currency_code, effective_from,
       CASE WHEN scd_status = 'OVERLAP' THEN next_effective_from - INTERVAL 1 SECOND ELSE effective_to END AS effective_to,
       next_effective_from, scd_status,
       CASE WHEN next_effective_from IS NOT NULL THEN false ELSE is_current END AS is_current,
       source_system, record_updated_at, ingestion_timestamp, batch_id
FROM graded;
