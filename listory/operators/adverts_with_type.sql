-- Master rows plus the item type of their subtype.
SELECT l.id, l.external_listing_id, l.transaction_type_id, l.item_subtype_id, l.location_id,
       l.build_year, l.is_new_construction, l.has_passenger_lift, l.has_cellar, l.is_furnished,
       l.created_at AT TIME ZONE 'UTC' AS created_at, st.item_type_id
FROM listing l
JOIN item_subtype st ON st.item_subtype_id = l.item_subtype_id
