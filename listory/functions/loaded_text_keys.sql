-- The feed's loader columns with keys, codes and descriptions trimmed, blank as NULL.
SELECT NULLIF(trim(listing_id), '') AS listing_id,
       NULLIF(trim(transaction_type), '') AS transaction_type,
       NULLIF(trim(item_type), '') AS item_type,
       NULLIF(trim(item_subtype), '') AS item_subtype,
       start_date,
       change_date,
       price,
       area,
       site_area,
       floor,
       room_count,
       balcony_count,
       terrace_count,
       terrace_area,
       build_year,
       is_new_construction,
       has_passenger_lift,
       has_cellar,
       is_furnished,
       NULLIF(trim(city), '') AS city,
       zipcode,
       NULLIF(trim(description_fr), '') AS description_fr
FROM listing_feed
