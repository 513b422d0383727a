-- Some current advert has a non-empty description.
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
, n AS (SELECT count(*) AS c FROM snap s JOIN listing_description d ON d.listing_id = s.id
         WHERE d.body IS NOT NULL AND d.body <> '')
SELECT 'description_present' AS "check", c::DOUBLE AS observed, 1.0::DOUBLE AS threshold,
       CASE WHEN c = 0 THEN 'fail' ELSE 'pass' END AS status FROM n
