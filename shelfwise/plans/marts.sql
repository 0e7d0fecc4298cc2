-- Reference definitions of the dimensions and facts.
CREATE OR REPLACE TEMP VIEW dim_supplier AS
SELECT supplier_id, supplier_name, country, timezone, status FROM clean_suppliers WHERE is_valid_record;

CREATE OR REPLACE TEMP VIEW dim_warehouse AS
SELECT warehouse_id, warehouse_name, region, timezone, capacity_units, active_flag
FROM clean_warehouses WHERE is_valid_record;

CREATE OR REPLACE TEMP VIEW dim_product AS
SELECT md5(sku_id || '|' || strftime(effective_from, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(effective_from) % 1000000 = 0 THEN ''
                   ELSE rtrim('.' || lpad(CAST(microsecond(effective_from) % 1000000 AS VARCHAR), 6, '0'), '0') END
           || '+00') AS product_sk,
       sku_id, category, brand, pack_size, product_status, effective_from, effective_to, is_current
FROM clean_product WHERE is_valid_record;

CREATE OR REPLACE TEMP VIEW fact_sales AS
SELECT d.product_sk, s.order_id, s.order_line, s.warehouse_id, s.order_timestamp, s.ordered_qty, s.fulfilled_qty,
       s.unit_price_foreign, s.discount_amount_foreign, s.currency_code, s.status, s.cancel_reason,
       s.customer_promised_delivery_date
FROM (SELECT * FROM clean_sales WHERE is_valid_record) s
LEFT JOIN dim_product d ON s.sku_id = d.sku_id AND d.effective_from <= s.order_timestamp
     AND (s.order_timestamp < d.effective_to OR d.effective_to IS NULL);

CREATE OR REPLACE TEMP VIEW fact_purchase_orders AS
SELECT d.product_sk, p.po_id, p.po_line, p.po_date, p.supplier_id, p.warehouse_id, p.ordered_qty,
       p.unit_cost_foreign, p.currency_code, p.expected_delivery_date, p.supplier_promised_ship_date, p.status
FROM (SELECT * FROM clean_purchase_orders WHERE is_valid_record) p
LEFT JOIN dim_product d ON p.sku_id = d.sku_id AND d.effective_from <= p.po_date
     AND (p.po_date < d.effective_to OR d.effective_to IS NULL);

CREATE OR REPLACE TEMP VIEW fact_movements AS
SELECT d.product_sk, m.movement_id, m.movement_timestamp, m.from_warehouse_id, m.to_warehouse_id, m.movement_type,
       m.quantity, m.reference_id, m.transfer_id
FROM (SELECT * FROM clean_movements WHERE is_valid_record) m
LEFT JOIN dim_product d ON m.sku_id = d.sku_id AND d.effective_from <= m.movement_timestamp
     AND (m.movement_timestamp < d.effective_to OR d.effective_to IS NULL);

CREATE OR REPLACE TEMP VIEW fact_receipts AS
SELECT d.product_sk, r.receipt_id, r.po_id, r.warehouse_id, r.actual_receipt_date, r.putaway_date, r.received_qty,
       r.rejected_qty, r.wms_bin_location
FROM (SELECT * FROM clean_receipts WHERE is_valid_record) r
LEFT JOIN dim_product d ON r.sku_id = d.sku_id AND d.effective_from <= r.actual_receipt_date
     AND (r.actual_receipt_date < d.effective_to OR d.effective_to IS NULL);

CREATE OR REPLACE TEMP VIEW fact_snapshots AS
SELECT d.product_sk, s.warehouse_id, s.snapshot_date, s.on_hand_qty, s.reserved_qty, s.damaged_qty
FROM (SELECT * FROM clean_snapshots WHERE is_valid_record) s
LEFT JOIN dim_product d ON s.sku_id = d.sku_id AND d.effective_from <= s.snapshot_date
     AND (s.snapshot_date < d.effective_to OR d.effective_to IS NULL);

CREATE OR REPLACE TEMP VIEW fact_shipments AS
SELECT shipment_id, po_id, tracking_id, carrier_id, supplier_handover_date, ship_date, expected_arrival_date,
       destination_warehouse_id
FROM clean_shipments WHERE is_valid_record;

CREATE OR REPLACE TEMP VIEW fact_telemetry AS
SELECT tracking_id, shipment_id, delivery_status, event_name, location, exception_code, event_timestamp
FROM clean_telemetry WHERE is_valid_record;
