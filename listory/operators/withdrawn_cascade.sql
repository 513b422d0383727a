-- Removing adverts without an open version, with their versions and descriptions.
WITH withdrawn AS (
  SELECT l.id FROM listing l
  WHERE NOT EXISTS (SELECT 1 FROM listing_version v WHERE v.listing_id = l.id AND v.valid_to IS NULL)
)
SELECT 'listing' AS table_name,
       count(*) FILTER (WHERE id IN (SELECT id FROM withdrawn))::BIGINT AS rows_removed,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM withdrawn))::BIGINT AS rows_kept FROM listing
UNION ALL SELECT 'listing_version',
       count(*) FILTER (WHERE listing_id IN (SELECT id FROM withdrawn))::BIGINT,
       count(*) FILTER (WHERE listing_id NOT IN (SELECT id FROM withdrawn))::BIGINT FROM listing_version
UNION ALL SELECT 'listing_description',
       count(*) FILTER (WHERE listing_id IN (SELECT id FROM withdrawn))::BIGINT,
       count(*) FILTER (WHERE listing_id NOT IN (SELECT id FROM withdrawn))::BIGINT FROM listing_description
