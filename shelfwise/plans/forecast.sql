-- Reference definitions of the demand history, the forecast horizon and the linear weekly forecast.
CREATE OR REPLACE TEMP VIEW daily_demand AS
SELECT product_sk, CAST(order_timestamp AS DATE) AS sale_date, CAST(sum(fulfilled_qty) AS BIGINT) AS units
FROM fact_sales WHERE order_timestamp IS NOT NULL GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW daily_demand_filled AS
WITH bounds AS (
    SELECT product_sk, min(sale_date) AS first_day, max(sale_date) AS last_day
    FROM daily_demand WHERE product_sk IS NOT NULL GROUP BY 1 HAVING max(sale_date) > min(sale_date)
), grid AS (
    SELECT product_sk, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM bounds
)
SELECT g.product_sk, g.sale_date, CAST(coalesce(d.units, 0) AS BIGINT) AS units
FROM grid g LEFT JOIN daily_demand d ON g.product_sk = d.product_sk AND g.sale_date = d.sale_date;

CREATE OR REPLACE TEMP VIEW forecast_calendar AS
SELECT CAST((SELECT max(sale_date) FROM daily_demand) + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       CAST(h AS BIGINT) AS horizon_day
FROM range(1, 31) r(h);

-- Two-pass least squares: weekday means by window, then the pooled within-group slope.
CREATE OR REPLACE TEMP VIEW demand_forecast_linear_weekly AS
WITH h AS (
    SELECT product_sk, sale_date, CAST(units AS DOUBLE) AS y, CAST(sale_date - DATE '2000-01-01' AS DOUBLE) AS t,
           count(*) OVER (PARTITION BY product_sk) AS n_days
    FROM daily_demand_filled
), g AS (
    SELECT *, CASE WHEN n_days >= 14 THEN dayofweek(sale_date) ELSE -1 END AS grp FROM h
), c AS (
    SELECT *, avg(t) OVER (PARTITION BY product_sk, grp) AS mt, avg(y) OVER (PARTITION BY product_sk, grp) AS my FROM g
), slope AS (
    SELECT product_sk, sum((t - mt) * (y - my)) / sum((t - mt) * (t - mt)) AS b, any_value(n_days) AS n_days
    FROM c GROUP BY 1
), levels AS (
    SELECT product_sk, grp, any_value(mt) AS mt, any_value(my) AS my FROM c GROUP BY 1, 2
), f AS (
    SELECT s.product_sk, cal.forecast_date,
           l.my + s.b * (CAST(cal.forecast_date - DATE '2000-01-01' AS DOUBLE) - l.mt) AS yhat
    FROM slope s CROSS JOIN forecast_calendar cal
    JOIN levels l ON l.product_sk = s.product_sk
         AND l.grp = CASE WHEN s.n_days >= 14 THEN dayofweek(cal.forecast_date) ELSE -1 END
)
SELECT product_sk, forecast_date, CAST(round_even(greatest(round(yhat, 6), 0.0), 0) AS DOUBLE) AS predicted_sales_qty
FROM f;
