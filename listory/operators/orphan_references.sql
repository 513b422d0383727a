-- Child rows whose non-NULL reference has no parent row.
SELECT 'item_subtype' AS child_table, 'item_type_id' AS child_column, 'item_type' AS parent_table,
       count(*)::BIGINT AS orphans FROM item_subtype c
       WHERE c.item_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_type p WHERE p.item_type_id = c.item_type_id)
UNION ALL SELECT 'location', 'city_id', 'city', count(*)::BIGINT FROM location c
       WHERE c.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city p WHERE p.city_id = c.city_id)
UNION ALL SELECT 'location', 'zipcode_id', 'zipcode', count(*)::BIGINT FROM location c
       WHERE c.zipcode_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zipcode p WHERE p.zipcode_id = c.zipcode_id)
UNION ALL SELECT 'listing', 'transaction_type_id', 'transaction_type', count(*)::BIGINT FROM listing c
       WHERE c.transaction_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transaction_type p WHERE p.transaction_type_id = c.transaction_type_id)
UNION ALL SELECT 'listing', 'item_subtype_id', 'item_subtype', count(*)::BIGINT FROM listing c
       WHERE c.item_subtype_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_subtype p WHERE p.item_subtype_id = c.item_subtype_id)
UNION ALL SELECT 'listing', 'location_id', 'location', count(*)::BIGINT FROM listing c
       WHERE c.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location p WHERE p.location_id = c.location_id)
UNION ALL SELECT 'listing_version', 'listing_id', 'listing', count(*)::BIGINT FROM listing_version c
       WHERE c.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listing p WHERE p.id = c.listing_id)
UNION ALL SELECT 'listing_description', 'listing_id', 'listing', count(*)::BIGINT FROM listing_description c
       WHERE c.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listing p WHERE p.id = c.listing_id)
