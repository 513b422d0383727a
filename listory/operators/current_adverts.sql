-- Current snapshot: one row per advert and open version, with the subtype's item type.
SELECT l.id, l.external_listing_id, l.transaction_type_id, st.item_type_id, l.item_subtype_id,
       l.location_id, l.build_year, l.is_new_construction, l.has_passenger_lift, l.has_cellar,
       l.is_furnished, v.price, v.area, v.site_area, v.floor, v.room_count, v.balcony_count,
       v.terrace_count, v.terrace_area, v.valid_from AT TIME ZONE 'UTC' AS valid_from
FROM listing l
JOIN listing_version v ON v.listing_id = l.id AND v.valid_to IS NULL
JOIN item_subtype st ON st.item_subtype_id = l.item_subtype_id
