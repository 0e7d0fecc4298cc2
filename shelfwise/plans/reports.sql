-- Reference definitions of the report datasets and summaries.
CREATE OR REPLACE TEMP VIEW risk_overview AS
SELECT CAST(coalesce(sum(reorder_qty), 0) AS BIGINT) AS total_reorder_qty,
       CAST(coalesce(sum(revenue_at_risk), 0) AS DOUBLE) AS total_revenue_at_risk,
       CAST(count(DISTINCT product_sk) AS BIGINT) AS distinct_products
FROM risk_measures;

CREATE OR REPLACE TEMP VIEW risk_status_breakdown AS
SELECT risk_status, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) / (SELECT count(*) FROM replenishment_risk) AS DOUBLE) AS share
FROM replenishment_risk GROUP BY 1;

CREATE OR REPLACE TEMP VIEW top_skus_at_risk AS
WITH per_sku AS (
    SELECT d.sku_id, CAST(sum(m.revenue_at_risk) AS DOUBLE) AS sku_revenue_at_risk
    FROM risk_measures m JOIN dim_product d ON m.product_sk = d.product_sk GROUP BY 1
), total AS (SELECT sum(revenue_at_risk) AS t FROM risk_measures)
SELECT CAST(row_number() OVER (ORDER BY sku_revenue_at_risk DESC, sku_id) AS BIGINT) AS rank, sku_id,
       sku_revenue_at_risk, CAST(CASE WHEN total.t <> 0 THEN sku_revenue_at_risk / total.t END AS DOUBLE) AS share
FROM per_sku CROSS JOIN total
ORDER BY sku_revenue_at_risk DESC, sku_id LIMIT 10;

CREATE OR REPLACE TEMP VIEW buyer_action_list AS
SELECT m.product_sk, d.brand, d.category, d.sku_id, m.starting_stock, m.projected_stockout_date,
       m.days_until_stockout, m.risk_status, m.reorder_qty, m.revenue_at_risk
FROM risk_measures m JOIN dim_product d ON m.product_sk = d.product_sk;

CREATE OR REPLACE TEMP VIEW sku_deep_dive AS
SELECT forecast_date, CAST(sum(daily_burn_qty) AS DOUBLE) AS daily_burn_qty,
       CAST(sum(projected_inventory_left) AS DOUBLE) AS projected_inventory_left,
       CAST((SELECT sum(starting_stock) FROM (SELECT DISTINCT product_sk, starting_stock FROM daily_depletion)) AS BIGINT)
           AS starting_stock_total,
       CAST((SELECT coalesce(sum(forecast_qty), 0) FROM risk_measures) AS DOUBLE) AS forecast_qty_total,
       CAST((SELECT coalesce(sum(reorder_qty), 0) FROM risk_measures) AS BIGINT) AS reorder_qty_total
FROM daily_depletion GROUP BY 1;

CREATE OR REPLACE TEMP VIEW inventory_discrepancy_summary AS
SELECT warehouse_id, discrepancy_status, CAST(count(*) AS BIGINT) AS pairs, CAST(sum(discrepancy_qty) AS BIGINT) AS discrepancy_qty
FROM recon_inventory GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW lead_time_status_by_supplier AS
SELECT s.supplier_id, r.fulfillment_status, CAST(count(*) AS BIGINT) AS lines,
       CAST(avg(r.supplier_delay_days) AS DOUBLE) AS avg_supplier_delay_days,
       CAST(avg(r.carrier_delay_days) AS DOUBLE) AS avg_carrier_delay_days
FROM recon_lead_times r JOIN (SELECT DISTINCT po_id, supplier_id FROM fact_purchase_orders) s ON r.po_id = s.po_id
GROUP BY ALL;
