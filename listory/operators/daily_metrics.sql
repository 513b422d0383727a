-- Daily quality metrics of the current snapshot, dated by its latest change.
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
SELECT CAST(max(valid_from) AS DATE) AS metric_date,
       count(*)::BIGINT AS total_current,
       quantile_cont(price::DOUBLE, 0.5) AS price_p50,
       quantile_cont(price::DOUBLE, 0.95) AS price_p95,
       quantile_cont(area::DOUBLE, 0.5) AS area_p50,
       quantile_cont(area::DOUBLE, 0.95) AS area_p95,
       avg(CASE WHEN regexp_full_match(code, '[0-9]{5}') THEN 1.0 ELSE 0.0 END)::DOUBLE AS zip5_coverage,
       sum(CASE WHEN terrace_area IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS terrace_area_nonnull,
       (SELECT count(*) FROM listing_description WHERE body IS NOT NULL AND body <> '')::BIGINT AS desc_nonnull
FROM j
