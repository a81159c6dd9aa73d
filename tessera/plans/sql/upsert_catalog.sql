-- First-arrived coarse granule per product, tile and date, with the number superseded.
WITH g AS (
  SELECT product, tile, date, granule, min(received_at) AS arrival
  FROM coarse_granules GROUP BY product, tile, date, granule
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product, tile, date ORDER BY arrival, granule) AS rk,
         count(*) OVER (PARTITION BY product, tile, date) AS n
  FROM g
)
SELECT product, tile, date, granule, arrival, CAST(n - 1 AS INTEGER) AS n_superseded FROM r WHERE rk = 1
