-- Reference definitions of the four parser reports over distinct feed texts.
CREATE OR REPLACE TEMP VIEW parse_timestamps_day_first AS
SELECT raw_text, sw_ts_day_first(raw_text) AS parsed
FROM (SELECT DISTINCT order_timestamp_raw AS raw_text FROM raw_sales_orders WHERE order_timestamp_raw IS NOT NULL);

CREATE OR REPLACE TEMP VIEW parse_timestamps_month_first AS
SELECT raw_text, sw_ts_month_first(raw_text) AS parsed
FROM (SELECT DISTINCT event_timestamp_raw AS raw_text FROM raw_fulfillment_events WHERE event_timestamp_raw IS NOT NULL);

CREATE OR REPLACE TEMP VIEW money_texts AS
SELECT DISTINCT raw_text FROM (
    SELECT unit_price_foreign_raw AS raw_text FROM raw_sales_orders
    UNION ALL SELECT discount_amount_foreign_raw FROM raw_sales_orders
) WHERE raw_text IS NOT NULL;

CREATE OR REPLACE TEMP VIEW parse_money AS SELECT raw_text, sw_money(raw_text) AS amount FROM money_texts;
