-- One current advert with its description.
WITH snap AS (
  SELECT l.id, l.external_listing_id, l.transaction_type_id, l.item_subtype_id, l.location_id,
         l.build_year, l.is_new_construction, l.has_passenger_lift, l.has_cellar, l.is_furnished,
         v.price, v.area, v.site_area, v.floor, v.room_count, v.balcony_count, v.terrace_count,
         v.terrace_area, v.valid_from AT TIME ZONE 'UTC' AS valid_from
  FROM listing l
  JOIN listing_version v ON v.listing_id = l.id AND v.valid_to IS NULL
  JOIN item_subtype st0 ON st0.item_subtype_id = l.item_subtype_id
), base AS (
  SELECT s.id, s.external_listing_id, tt.code AS transaction_type, it.code AS item_type,
         st.code AS item_subtype, c.name AS city, z.code AS zipcode, s.build_year,
         s.is_new_construction, s.has_passenger_lift, s.has_cellar, s.is_furnished,
         s.price, s.area, s.site_area, s.floor, s.room_count, s.balcony_count, s.terrace_count,
         s.terrace_area, s.valid_from
  FROM snap s
  JOIN item_subtype st ON st.item_subtype_id = s.item_subtype_id
  JOIN item_type it ON it.item_type_id = st.item_type_id
  JOIN transaction_type tt ON tt.transaction_type_id = s.transaction_type_id
  JOIN location loc ON loc.location_id = s.location_id
  JOIN city c ON c.city_id = loc.city_id
  JOIN zipcode z ON z.zipcode_id = loc.zipcode_id
)
SELECT b.*, d.body AS description_fr FROM base b LEFT JOIN listing_description d ON d.listing_id = b.id WHERE b.external_listing_id = '100000000'
