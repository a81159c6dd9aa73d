-- Jobs (normalised tile, UTC target date, build, counter) without all four product layer files.
WITH r AS (
  SELECT request_id, upper(trim(tile)) AS tile, CAST(overpass_time AS DATE) AS target_date, build, counter
  FROM run_requests
), j AS (
  SELECT min(request_id) AS request_id, tile, target_date, build, counter,
         printf('FUSED_%s_%s_%s_%02d', tile, strftime(target_date, '%Y%m%d'), build, counter) AS product_id
  FROM r GROUP BY tile, target_date, build, counter
), f AS (
  SELECT regexp_extract(path, '^products/([^/]+)/', 1) AS product_id,
         regexp_extract(path, '^products/[^/]+/(.*)\.tif$', 1) AS file
  FROM archive_files WHERE path LIKE 'products/%'
), done AS (
  SELECT product_id FROM f
  WHERE file IN (product_id || '_NDVI', product_id || '_NDVI_UQ', product_id || '_albedo', product_id || '_albedo_UQ')
  GROUP BY product_id HAVING count(DISTINCT file) = 4
)
SELECT request_id, tile, target_date, build, counter, product_id FROM j
WHERE product_id NOT IN (SELECT product_id FROM done)
