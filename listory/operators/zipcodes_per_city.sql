-- Distinct non-NULL zip codes per city (missing-value tokens read as NULL).
WITH f AS (
  SELECT CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
         CASE WHEN zipcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zipcode END AS zipcode
  FROM listing_feed
)
SELECT city, count(DISTINCT zipcode)::BIGINT AS zipcode_cardinality_by_city
FROM f GROUP BY city
ORDER BY zipcode_cardinality_by_city DESC, city ASC NULLS FIRST
