-- Raw spellings of the twelve flags, how each is read, and row counts.
WITH cells AS (
  SELECT f.flag, CASE f.flag
      WHEN 'accident' THEN accident WHEN 'belts' THEN belts WHEN 'personal_injury' THEN personal_injury
      WHEN 'property_damage' THEN property_damage WHEN 'fatal' THEN fatal
      WHEN 'commercial_license' THEN commercial_license WHEN 'hazmat' THEN hazmat
      WHEN 'commercial_vehicle' THEN commercial_vehicle WHEN 'alcohol' THEN alcohol
      WHEN 'work_zone' THEN work_zone WHEN 'search_conducted' THEN search_conducted
      WHEN 'contributed_to_accident' THEN contributed_to_accident END AS raw_value
  FROM raw_all, (VALUES ('accident'), ('belts'), ('personal_injury'), ('property_damage'), ('fatal'),
                        ('commercial_license'), ('hazmat'), ('commercial_vehicle'), ('alcohol'),
                        ('work_zone'), ('search_conducted'), ('contributed_to_accident')) f(flag)
)
SELECT flag, raw_value,
       CASE WHEN lower(trim(raw_value, :ws)) IN ('yes', 'y', 'true', '1') THEN TRUE
            WHEN lower(trim(raw_value, :ws)) IN ('no', 'n', 'false', '0') THEN FALSE END AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM cells GROUP BY flag, raw_value
