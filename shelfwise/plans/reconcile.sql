-- Reference definitions of recon_inventory, recon_inventory_signed_ledger and recon_lead_times.
CREATE OR REPLACE TEMP VIEW recon_inventory AS
WITH snap AS (
    SELECT warehouse_id, product_sk, on_hand_qty FROM fact_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_snapshots)
), rec AS (SELECT warehouse_id, product_sk, sum(received_qty) AS q FROM fact_receipts GROUP BY ALL),
sold AS (SELECT warehouse_id, product_sk, sum(fulfilled_qty) AS q FROM fact_sales GROUP BY ALL),
mv_in AS (SELECT to_warehouse_id AS warehouse_id, product_sk, sum(quantity) AS q FROM fact_movements
          WHERE to_warehouse_id IS NOT NULL GROUP BY ALL),
mv_out AS (SELECT from_warehouse_id AS warehouse_id, product_sk, sum(quantity) AS q FROM fact_movements
           WHERE from_warehouse_id IS NOT NULL GROUP BY ALL),
a AS (
    SELECT coalesce(snap.warehouse_id, rec.warehouse_id) AS warehouse_id,
           coalesce(snap.product_sk, rec.product_sk) AS product_sk, snap.on_hand_qty, rec.q AS received
    FROM snap FULL OUTER JOIN rec ON snap.warehouse_id = rec.warehouse_id AND snap.product_sk = rec.product_sk
), b AS (
    SELECT coalesce(a.warehouse_id, sold.warehouse_id) AS warehouse_id,
           coalesce(a.product_sk, sold.product_sk) AS product_sk, a.on_hand_qty, a.received, sold.q AS sold
    FROM a FULL OUTER JOIN sold ON a.warehouse_id = sold.warehouse_id AND a.product_sk = sold.product_sk
), c AS (
    SELECT b.warehouse_id, b.product_sk, CAST(coalesce(b.received, 0) AS BIGINT) AS total_received_qty,
           CAST(coalesce(mv_in.q, 0) AS BIGINT) AS total_transferred_in_qty,
           CAST(coalesce(mv_out.q, 0) AS BIGINT) AS total_transferred_out_qty,
           CAST(coalesce(b.sold, 0) AS BIGINT) AS total_sold_qty,
           CAST(coalesce(b.on_hand_qty, 0) AS BIGINT) AS wms_reported_qty
    FROM b
    LEFT JOIN mv_in ON b.warehouse_id = mv_in.warehouse_id AND b.product_sk = mv_in.product_sk
    LEFT JOIN mv_out ON b.warehouse_id = mv_out.warehouse_id AND b.product_sk = mv_out.product_sk
), d AS (
    SELECT *, total_received_qty + total_transferred_in_qty - total_transferred_out_qty - total_sold_qty
           AS calculated_physical_qty FROM c
)
SELECT warehouse_id, product_sk, total_received_qty, total_transferred_in_qty, total_transferred_out_qty,
       total_sold_qty, calculated_physical_qty, wms_reported_qty, wms_reported_qty - calculated_physical_qty AS discrepancy_qty,
       CASE WHEN wms_reported_qty - calculated_physical_qty > 0 THEN 'FALSE_STOCK'
            WHEN wms_reported_qty - calculated_physical_qty < 0 THEN 'MISSING_STOCK' ELSE 'ACCURATE' END AS discrepancy_status
FROM d;

CREATE OR REPLACE TEMP VIEW recon_inventory_signed_ledger AS
WITH ledger AS (
    SELECT CASE WHEN movement_type IN ('SALE', 'DAMAGE', 'TRANSFER_OUT') THEN from_warehouse_id ELSE to_warehouse_id END
           AS warehouse_id, product_sk, sum(quantity) AS q
    FROM fact_movements
    WHERE (CASE WHEN movement_type IN ('SALE', 'DAMAGE', 'TRANSFER_OUT') THEN from_warehouse_id ELSE to_warehouse_id END)
          IS NOT NULL
    GROUP BY ALL
), snap AS (
    SELECT warehouse_id, product_sk, on_hand_qty FROM fact_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_snapshots)
), j AS (
    SELECT coalesce(ledger.warehouse_id, snap.warehouse_id) AS warehouse_id,
           coalesce(ledger.product_sk, snap.product_sk) AS product_sk,
           CAST(coalesce(ledger.q, 0) AS BIGINT) AS calculated_physical_qty,
           CAST(coalesce(snap.on_hand_qty, 0) AS BIGINT) AS wms_reported_qty
    FROM ledger FULL OUTER JOIN snap ON ledger.warehouse_id = snap.warehouse_id AND ledger.product_sk = snap.product_sk
)
SELECT *, wms_reported_qty - calculated_physical_qty AS discrepancy_qty,
       CASE WHEN wms_reported_qty - calculated_physical_qty > 0 THEN 'FALSE_STOCK'
            WHEN wms_reported_qty - calculated_physical_qty < 0 THEN 'MISSING_STOCK' ELSE 'ACCURATE' END AS discrepancy_status
FROM j;

CREATE OR REPLACE TEMP VIEW recon_lead_times AS
WITH rec AS (
    SELECT po_id, product_sk, max(actual_receipt_date) AS last_receipt, sum(received_qty) AS received
    FROM fact_receipts GROUP BY ALL
), shp AS (
    SELECT po_id, max(supplier_handover_date) AS handover, max(ship_date) AS shipped,
           max(expected_arrival_date) AS expected_arrival
    FROM fact_shipments GROUP BY ALL
), j AS (
    SELECT o.po_id, o.product_sk, CAST(o.ordered_qty AS BIGINT) AS ordered_qty,
           CAST(coalesce(rec.received, 0) AS BIGINT) AS received_qty,
           CAST(date_diff('day', CAST(o.supplier_promised_ship_date AS DATE), CAST(shp.handover AS DATE)) AS BIGINT)
               AS supplier_delay_days,
           CAST(date_diff('day', CAST(shp.expected_arrival AS DATE), CAST(rec.last_receipt AS DATE)) AS BIGINT)
               AS carrier_delay_days,
           shp.shipped, rec.last_receipt
    FROM fact_purchase_orders o
    LEFT JOIN rec ON o.po_id = rec.po_id AND o.product_sk = rec.product_sk
    LEFT JOIN shp ON o.po_id = shp.po_id
)
SELECT po_id, product_sk, ordered_qty, received_qty, ordered_qty - received_qty AS shortage_qty,
       supplier_delay_days, carrier_delay_days,
       CASE WHEN shipped IS NULL THEN 'PENDING_SHIPMENT'
            WHEN last_receipt IS NULL THEN 'IN_TRANSIT'
            WHEN received_qty < ordered_qty THEN 'SHORT_SHIPPED'
            WHEN supplier_delay_days > 0 THEN 'SUPPLIER_LATE'
            WHEN carrier_delay_days > 0 THEN 'CARRIER_LATE'
            ELSE 'ON_TIME' END AS fulfillment_status
FROM j;

CREATE OR REPLACE TEMP VIEW stream_stock_position AS
SELECT CASE WHEN movement_type IN ('SALE', 'DAMAGE', 'TRANSFER_OUT') THEN from_warehouse_id ELSE to_warehouse_id END
           AS warehouse_id,
       sku_id, CAST(sum(quantity) AS BIGINT) AS stock_qty, CAST(count(*) AS BIGINT) AS movements,
       max(movement_timestamp) AS last_movement_at
FROM clean_movements
WHERE is_valid_record
  AND (CASE WHEN movement_type IN ('SALE', 'DAMAGE', 'TRANSFER_OUT') THEN from_warehouse_id ELSE to_warehouse_id END)
      IS NOT NULL
GROUP BY ALL;
