-- Cleaned stop records (without id), stated in DuckDB SQL over the raw
-- table stop_records and the lookups make_aliases and color_aliases.
-- It is a second, independent statement of the cleaning rules that the
-- tests compare the Spark plan with. :ws is replaced by the white-space
-- characters that strip removes; :tokens by the missing-value tokens.
raw_all AS (
  SELECT
    <<token_nulled>>,
    source_file, exported_at
  FROM stop_records
),
raw AS (
  SELECT DISTINCT <<record_columns>> FROM raw_all
),
make_lookup AS (
  SELECT upper(trim(code, :ws)) AS code, min(make) AS make
  FROM make_aliases GROUP BY 1
),
color_lookup AS (
  SELECT upper(trim(code, :ws)) AS code, min(color) AS color
  FROM color_aliases GROUP BY 1
),
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_matches(r.date_of_stop, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
           THEN TRY_CAST(regexp_extract(r.date_of_stop, '/([0-9]{4})$', 1) || '-' ||
                         lpad(regexp_extract(r.date_of_stop, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                         lpad(regexp_extract(r.date_of_stop, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS DATE)
         WHEN regexp_matches(r.date_of_stop, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(r.date_of_stop AS DATE)
    END AS d0,
    replace(trim(r.time_of_stop, :ws), '.', ':') AS t0,
    m.code AS make_code, m.make AS make_value,
    c.code AS color_code, c.color AS color_value
  FROM raw r
  LEFT JOIN make_lookup m ON m.code = nullif(upper(trim(r.make, :ws)), '')
  LEFT JOIN color_lookup c ON c.code = nullif(upper(trim(r.color, :ws)), '')
),
timed AS (
  SELECT p.*,
    CASE WHEN year(d0) <= 2026 THEN d0 END AS d,
    CASE WHEN regexp_matches(t0, '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
          AND CAST(split_part(t0, ':', 1) AS INT) BETWEEN 0 AND 23
          AND CAST(split_part(t0, ':', 2) AS INT) BETWEEN 0 AND 59
          AND CAST(split_part(t0, ':', 3) AS INT) BETWEEN 0 AND 59
         THEN lpad(split_part(t0, ':', 1), 2, '0') || ':' || lpad(split_part(t0, ':', 2), 2, '0')
              || ':' || lpad(split_part(t0, ':', 3), 2, '0') END AS t,
    CASE WHEN regexp_matches(trim(latitude, :ws), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(trim(latitude, :ws) AS DECIMAL(38, 17)) END AS lat0,
    CASE WHEN regexp_matches(trim(longitude, :ws), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(trim(longitude, :ws) AS DECIMAL(38, 17)) END AS lon0,
    CASE WHEN regexp_matches(trim(year, :ws), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(trim(year, :ws) AS DECIMAL(38, 17)) END AS y0
  FROM parsed p
),
cleaned AS (
  SELECT
    seqid AS seq_id,
    d AS date_of_stop,
    t AS time_of_stop,
    <<upper_agency>> AS agency,
    <<upper_subagency>> AS sub_agency,
    <<title_description>> AS description,
    <<title_location>> AS location,
    CAST(CASE WHEN lat0 <> 0 AND lat0 BETWEEN 24 AND 50 THEN lat0 END AS DECIMAL(10, 7)) AS latitude,
    CAST(CASE WHEN lon0 <> 0 AND lon0 BETWEEN -125 AND -65 THEN lon0 END AS DECIMAL(10, 7)) AS longitude,
    <<flags_a>>,
    <<na_search_disposition>> AS search_disposition,
    <<na_search_outcome>> AS search_outcome,
    search_reason,
    search_reason_for_stop,
    <<na_search_type>> AS search_type,
    search_arrest_reason,
    <<state_state>> AS state,
    vehicletype AS vehicle_type,
    CAST(CASE WHEN y0 = floor(y0) AND y0 BETWEEN 1960 AND 2026 THEN y0 END AS SMALLINT) AS vehicle_year,
    CASE WHEN make_code IS NOT NULL THEN make_value ELSE nullif(upper(trim(make, :ws)), '') END AS make,
    <<upper_model>> AS model,
    CASE WHEN color_code IS NOT NULL THEN color_value ELSE nullif(upper(trim(color, :ws)), '') END AS color,
    <<title_violation_type>> AS violation_type,
    nullif(trim(charge, :ws), '') AS charge,
    nullif(trim(article, :ws), '') AS article,
    <<flag_contributed_to_accident>> AS contributed_to_accident,
    CASE WHEN upper(trim(race, :ws)) IN ('NAN', '', 'UNKNOWN', 'U') THEN NULL ELSE upper(trim(race, :ws)) END AS race,
    CASE WHEN upper(trim(gender, :ws)) IN ('M', 'F') THEN upper(trim(gender, :ws)) ELSE 'Unknown' END AS gender,
    <<title_driver_city>> AS driver_city,
    <<state_driver_state>> AS driver_state,
    <<state_dl_state>> AS dl_state,
    arrest_type,
    CAST(CAST(substr(t, 1, 2) AS INT) AS TINYINT) AS stop_hour,
    CASE WHEN t IS NULL THEN 'Unknown'
         WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 5 AND 11 THEN 'Morning'
         WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 17 AND 20 THEN 'Evening'
         ELSE 'Night' END AS time_of_day,
    dayname(d) AS day_of_week,
    CAST(month(d) AS TINYINT) AS month,
    CAST(year(d) AS SMALLINT) AS year_of_stop
  FROM timed
)
