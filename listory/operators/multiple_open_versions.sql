-- Adverts with more than one open version.
SELECT listing_id, count(*)::BIGINT AS open_versions
FROM listing_version WHERE valid_to IS NULL
GROUP BY listing_id HAVING count(*) > 1
