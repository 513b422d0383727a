-- At least 95% of current adverts have a 5-digit zip code.
WITH snap AS (
  SELECT l.id, l.location_id, v.price, v.area, v.terrace_area, v.valid_from AT TIME ZONE 'UTC' AS valid_from
  FROM listing l
  JOIN listing_version v ON v.listing_id = l.id AND v.valid_to IS NULL
  JOIN item_subtype st ON st.item_subtype_id = l.item_subtype_id
), j AS (
  SELECT s.*, z.code FROM snap s
  JOIN location loc ON loc.location_id = s.location_id
  JOIN zipcode z ON z.zipcode_id = loc.zipcode_id
)
, cov AS (SELECT avg(CASE WHEN regexp_full_match(code, '[0-9]{5}') THEN 1.0 ELSE 0.0 END)::DOUBLE AS c FROM j)
SELECT 'zip_coverage' AS "check", c AS observed, 0.95::DOUBLE AS threshold,
       CASE WHEN c IS NULL THEN 'skip' WHEN c < 0.95 THEN 'fail' ELSE 'pass' END AS status FROM cov
