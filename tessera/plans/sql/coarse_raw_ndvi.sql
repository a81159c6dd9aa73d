-- Daily 500 m NDVI from cloud-masked raw red (I1) and NIR (I2) of first-arrived granules.
WITH seg AS (
  SELECT DISTINCT ON (chunk_id) * FROM coarse_granules WHERE product = 'VNP09GA'
), arr AS (
  SELECT product, tile, date, granule, min(received_at) AS arrival FROM seg GROUP BY ALL
), win AS (
  SELECT granule FROM (
    SELECT granule, row_number() OVER (PARTITION BY product, tile, date ORDER BY arrival, granule) AS rk FROM arr
  ) WHERE rk = 1
), lay AS (
  SELECT s.tile, s.date, s.grid, s.row0, s.col0, s.width, unnest(s.layers) AS l
  FROM seg s WHERE s.granule IN (SELECT granule FROM win)
), cells AS (
  SELECT tile, date, grid, l.name AS layer, row0 AS "row", col0 + i - 1 AS col, l.dn[i] AS dn,
         CASE WHEN l.dn[i] <> l.fill THEN l.dn[i] * l.scale END AS value
  FROM lay, range(1, len(l.dn) + 1) t(i)
  WHERE l.dn IS NOT NULL AND len(l.dn) = width
), qf AS (
  SELECT tile, date, "row" AS r1k, col AS c1k, CASE WHEN value IS NOT NULL THEN dn END AS qf1
  FROM cells WHERE layer = 'QF1' AND grid = '1km'
), refl AS (
  SELECT c.tile, c.date, c."row", c.col, substr(c.layer, 13) AS band,
         CASE WHEN coalesce(((q.qf1 >> 2) & 3) > 0, true) THEN NULL ELSE c.value END AS value
  FROM cells c LEFT JOIN qf q
    ON q.tile = c.tile AND q.date = c.date AND q.r1k = c."row" // 2 AND q.c1k = c.col // 2
  WHERE c.grid = '500m' AND c.layer IN ('SurfReflect_I1', 'SurfReflect_I2')
), wide AS (
  SELECT tile, date, "row", col, max(value) FILTER (WHERE band = 'I1') AS red,
         max(value) FILTER (WHERE band = 'I2') AS nir
  FROM refl GROUP BY ALL
)
SELECT tile, date, "row", col, red, nir,
       CASE WHEN red IS NULL OR nir IS NULL OR nir + red = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, (nir - red) / (nir + red))) END AS ndvi
FROM wide
