-- Reference definitions of the risk table, what-if supply, depletion curve and per-version measures.
CREATE OR REPLACE TEMP VIEW version_stock AS
SELECT product_sk, CAST(sum(calculated_physical_qty) AS BIGINT) AS stock FROM recon_inventory GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW as_of AS
SELECT CAST(min(forecast_date) - 1 AS DATE) AS as_of FROM demand_forecast_linear_weekly;

CREATE OR REPLACE TEMP VIEW replenishment_risk AS
WITH cum AS (
    SELECT f.product_sk, f.forecast_date,
           s.stock - sum(f.predicted_sales_qty) OVER (PARTITION BY f.product_sk ORDER BY f.forecast_date) AS projected
    FROM demand_forecast_linear_weekly f JOIN version_stock s ON f.product_sk = s.product_sk
), stockout AS (
    SELECT product_sk, min(CASE WHEN projected <= 0 THEN forecast_date END) AS d FROM cum GROUP BY 1
), scored AS (
    SELECT s.product_sk, s.stock, so.d AS projected_stockout_date,
           CASE WHEN so.d IS NOT NULL THEN CAST(greatest(0, so.d - a.as_of) AS BIGINT) END AS days_until_stockout
    FROM version_stock s LEFT JOIN stockout so ON s.product_sk = so.product_sk CROSS JOIN as_of a
)
SELECT product_sk, CAST(greatest(stock, 0) AS BIGINT) AS starting_stock, projected_stockout_date, days_until_stockout,
       CASE WHEN stock <= 0 THEN 'OUT_OF_STOCK'
            WHEN days_until_stockout <= 14 THEN 'CRITICAL_REORDER'
            WHEN days_until_stockout <= 30 THEN 'WARNING_LOW_STOCK'
            ELSE 'HEALTHY' END AS risk_status
FROM scored;

CREATE OR REPLACE TEMP VIEW scenario_inbound AS
SELECT s.product_sk, CAST(a.as_of + 7 AS DATE) AS arrival_date, CAST(500 AS BIGINT) AS inbound_qty
FROM version_stock s CROSS JOIN as_of a WHERE s.stock < 50;

CREATE OR REPLACE TEMP VIEW daily_depletion AS
WITH grid AS (
    SELECT s.product_sk, s.stock, CAST(a.as_of + CAST(r.d AS INTEGER) AS DATE) AS forecast_date
    FROM version_stock s CROSS JOIN as_of a CROSS JOIN range(1, 31) r(d)
), j AS (
    SELECT g.*, CAST(coalesce(f.predicted_sales_qty, 0) AS DOUBLE) AS burn, CAST(coalesce(i.q, 0) AS BIGINT) AS inbound
    FROM grid g
    LEFT JOIN demand_forecast_linear_weekly f ON g.product_sk = f.product_sk AND g.forecast_date = f.forecast_date
    LEFT JOIN (SELECT product_sk, arrival_date, sum(inbound_qty) AS q FROM scenario_inbound GROUP BY ALL) i
           ON g.product_sk = i.product_sk AND g.forecast_date = i.arrival_date
)
SELECT product_sk, forecast_date, stock AS starting_stock, burn AS daily_burn_qty, inbound AS daily_inbound_qty,
       CAST(stock - sum(burn) OVER w + sum(inbound) OVER w AS DOUBLE) AS projected_inventory_left
FROM j
WINDOW w AS (PARTITION BY product_sk ORDER BY forecast_date);

CREATE OR REPLACE TEMP VIEW forecast_total AS
SELECT product_sk, CAST(sum(predicted_sales_qty) AS DOUBLE) AS forecast_qty
FROM demand_forecast_linear_weekly GROUP BY 1;

CREATE OR REPLACE TEMP VIEW risk_measures AS
SELECT r.*, coalesce(t.forecast_qty, 0.0) AS forecast_qty,
       CAST(ceil(greatest(CAST(coalesce(t.forecast_qty, 0) AS DECIMAL(38, 12)) * 44 / 30 - r.starting_stock, 0)) AS BIGINT)
           AS reorder_qty,
       CAST(CASE WHEN r.risk_status = 'HEALTHY' OR r.days_until_stockout IS NULL THEN 0.0
                 ELSE greatest(30 - r.days_until_stockout, 0) * coalesce(t.forecast_qty, 0.0) * 150.0 / 30.0 END AS DOUBLE)
           AS revenue_at_risk
FROM replenishment_risk r LEFT JOIN forecast_total t ON r.product_sk = t.product_sk;

CREATE OR REPLACE TEMP VIEW reorder_quantity AS SELECT product_sk, reorder_qty FROM risk_measures;
CREATE OR REPLACE TEMP VIEW revenue_at_risk AS SELECT product_sk, revenue_at_risk FROM risk_measures;
