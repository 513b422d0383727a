-- The feed projected onto the 22 columns the loader requires.
SELECT listing_id,
       transaction_type,
       item_type,
       item_subtype,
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
       city,
       zipcode,
       description_fr
FROM listing_feed
