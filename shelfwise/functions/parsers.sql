-- Reference definitions of the text parsers as DuckDB macros, used to check
-- the Spark column expressions. Dates are assembled from extracted fields with
-- make_timestamp, so an impossible calendar date gives NULL.

CREATE OR REPLACE TEMP MACRO sw_trim(s) AS regexp_replace(s, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g');
CREATE OR REPLACE TEMP MACRO sw_norm(s) AS upper(sw_trim(s));
CREATE OR REPLACE TEMP MACRO sw_id(s) AS CASE WHEN sw_norm(s) = 'N/A' THEN NULL ELSE sw_norm(s) END;
CREATE OR REPLACE TEMP MACRO sw_ref(s) AS
    CASE WHEN upper(sw_trim(s)) = 'N/A' OR sw_trim(s) = '' THEN NULL ELSE sw_trim(s) END;
CREATE OR REPLACE TEMP MACRO sw_blank(s) AS nullif(sw_norm(s), '');
CREATE OR REPLACE TEMP MACRO sw_missing(s) AS (s IS NULL OR s = '');
CREATE OR REPLACE TEMP MACRO sw_batch(s) AS
    CASE WHEN len(string_split(s, '_')) >= 2
         THEN string_split(s, '_')[1] || '_' || string_split(s, '_')[2] END;
CREATE OR REPLACE TEMP MACRO sw_int(s) AS
    CASE WHEN regexp_full_match(sw_trim(s), '[+-]?[0-9]+') THEN try_cast(sw_trim(s) AS BIGINT) END;
CREATE OR REPLACE TEMP MACRO sw_dec(s) AS
    CASE WHEN regexp_full_match(sw_trim(s), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(sw_trim(s) AS DECIMAL(38, 9)) END;
CREATE OR REPLACE TEMP MACRO sw_bool(s) AS
    CASE lower(sw_trim(s)) WHEN 'true' THEN true WHEN 'false' THEN false END;
CREATE OR REPLACE TEMP MACRO sw_money_text(s) AS replace(regexp_replace(s, '[^0-9.,-]', '', 'g'), ',', '.');
CREATE OR REPLACE TEMP MACRO sw_money(s) AS
    CASE WHEN regexp_full_match(sw_money_text(s), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(sw_money_text(s) AS DECIMAL(38, 9)) END;

-- A timestamp from text fields; NULL unless they name a real date and time.
CREATE OR REPLACE TEMP MACRO sw_mk(y, mo, d, h, mi, sec) AS
    CASE WHEN try_cast(y AS BIGINT) >= 1 AND try_cast(h AS BIGINT) < 24 AND try_cast(mi AS BIGINT) < 60
              AND try_cast(sec AS DOUBLE) < 60
         THEN try(make_timestamp(try_cast(y AS BIGINT), try_cast(mo AS BIGINT), try_cast(d AS BIGINT),
                                 try_cast(h AS BIGINT), try_cast(mi AS BIGINT), try_cast(sec AS DOUBLE))) END;
CREATE OR REPLACE TEMP MACRO sw_date(y, mo, d) AS sw_mk(y, mo, d, '0', '0', '0');

-- Minutes east of UTC for 'Z', '+hh:mm' or '-hh:mm'; 0 when absent.
CREATE OR REPLACE TEMP MACRO sw_offset_minutes(z) AS
    CASE WHEN z IS NULL OR z = '' OR z = 'Z' THEN 0
         ELSE (CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
              * (try_cast(z[2:3] AS BIGINT) * 60 + try_cast(z[5:6] AS BIGINT)) END;

-- Year-first text: Y-m-d, optionally ' '|T clock, optional fraction, optional zone.
CREATE OR REPLACE TEMP MACRO sw_year_first(t, re) AS
    CASE WHEN regexp_full_match(t, re) THEN
        sw_mk(regexp_extract(t, re, 1), regexp_extract(t, re, 2), regexp_extract(t, re, 3),
              coalesce(nullif(regexp_extract(t, re, 5), ''), '0'),
              coalesce(nullif(regexp_extract(t, re, 6), ''), '0'),
              coalesce(nullif(regexp_extract(t, re, 7), ''), '0') || coalesce(nullif(regexp_extract(t, re, 8), ''), ''))
        - to_minutes(sw_offset_minutes(regexp_extract(t, re, 9))) END;

CREATE OR REPLACE TEMP MACRO sw_serial(t) AS
    CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              AND try_cast(t AS DECIMAL(38, 9)) BETWEEN 30000 AND 60000
         THEN make_timestamp(CAST(round((try_cast(t AS DECIMAL(38, 9)) - 25569) * 86400, 0) AS BIGINT) * 1000000) END;

CREATE OR REPLACE TEMP MACRO sw_epoch(t) AS make_timestamp(try_cast(t AS BIGINT) * 1000000);

-- Day-first profile.
CREATE OR REPLACE TEMP MACRO sw_ts_day_first_trimmed(t) AS coalesce(
        CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}|T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
             THEN sw_year_first(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})')
             THEN sw_date(regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 3),
                          regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 2),
                          regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 1)) END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})')
             THEN sw_date(regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3),
                          regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2),
                          regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1)) END,
        CASE WHEN (regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') OR regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
                  AND CAST(t[4:5] AS INTEGER) > 12
             THEN sw_date(t[7:10], t[1:2], t[4:5]) END,
        CASE WHEN regexp_full_match(t, '[0-9]{10}') THEN sw_epoch(t) END,
        sw_serial(t));
CREATE OR REPLACE TEMP MACRO sw_ts_day_first(raw) AS sw_ts_day_first_trimmed(sw_trim(raw));

-- Month-first profile.
CREATE OR REPLACE TEMP MACRO sw_ts_month_first_parts(r, t) AS coalesce(
        CASE WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
             THEN sw_year_first(r, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})')
             THEN sw_date(regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3),
                          regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1),
                          regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2)) END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})')
             THEN sw_date(regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3),
                          regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2),
                          regexp_extract(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1)) END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})')
             THEN sw_date(regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 3),
                          regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 1),
                          regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 2)) END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})')
             THEN sw_date(regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 3),
                          regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 2),
                          regexp_extract(t, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 1)) END,
        CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
             THEN sw_year_first(t, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') END,
        CASE WHEN regexp_full_match(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])')
                  AND CAST(regexp_extract(t, ' ([0-9]{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
             THEN sw_mk(regexp_extract(t, '/([0-9]{4}) ', 1),
                        regexp_extract(t, '^([0-9]{1,2})/', 1),
                        regexp_extract(t, '^[0-9]{1,2}/([0-9]{1,2})/', 1),
                        CAST(CAST(regexp_extract(t, ' ([0-9]{1,2}):', 1) AS INTEGER) % 12
                             + CASE WHEN upper(right(t, 2)) = 'PM' THEN 12 ELSE 0 END AS VARCHAR),
                        regexp_extract(t, ':([0-9]{1,2}):', 1),
                        regexp_extract(t, ':([0-9]{1,2}) [AaPp][Mm]$', 1)) END,
        CASE WHEN regexp_full_match(t, '[0-9]+') AND try_cast(t AS BIGINT) BETWEEN 1000000000 AND 2000000000
             THEN sw_epoch(t) END,
        sw_serial(t));
CREATE OR REPLACE TEMP MACRO sw_ts_month_first(raw) AS sw_ts_month_first_parts(raw, sw_trim(raw));

CREATE OR REPLACE TEMP MACRO sw_ts_zoneless(raw) AS
    CASE WHEN regexp_full_match(sw_trim(raw), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
         THEN sw_year_first(sw_trim(raw), '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') END;
