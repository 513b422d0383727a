-- Rows breaking each row rule (NULL passes).
SELECT 'zipcode' AS table_name, 'zipcode_code_check' AS constraint_name, 'check' AS kind,
       count(*) FILTER (WHERE NOT regexp_full_match(code, '[0-9]{5}'))::BIGINT AS violations FROM zipcode
UNION ALL SELECT 'listing', 'listing_build_year_check', 'check',
       count(*) FILTER (WHERE build_year NOT BETWEEN 1800 AND 2100)::BIGINT FROM listing
UNION ALL SELECT 'listing_version', 'listing_version_price_check', 'check', count(*) FILTER (WHERE price < 0)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_area_check', 'check', count(*) FILTER (WHERE area < 0)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_site_area_check', 'check', count(*) FILTER (WHERE site_area < 0)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_terrace_area_check', 'check', count(*) FILTER (WHERE terrace_area < 0)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_floor_check', 'check', count(*) FILTER (WHERE floor NOT BETWEEN -5 AND 300)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_room_count_check', 'check', count(*) FILTER (WHERE room_count < 0)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_balcony_count_check', 'check', count(*) FILTER (WHERE balcony_count < 0)::BIGINT FROM listing_version
UNION ALL SELECT 'listing_version', 'listing_version_terrace_count_check', 'check', count(*) FILTER (WHERE terrace_count < 0)::BIGINT FROM listing_version
