-- Layers each coarse granule and grid holds (non-NULL counts) and the expected ones it lacks.
WITH expected(product, grid, layer) AS (VALUES
    ('VNP09GA', '500m', 'SurfReflect_I1'),
    ('VNP09GA', '500m', 'SurfReflect_I2'),
    ('VNP09GA', '500m', 'SurfReflect_I3'),
    ('VNP09GA', '1km', 'SurfReflect_M1'),
    ('VNP09GA', '1km', 'SurfReflect_M2'),
    ('VNP09GA', '1km', 'SurfReflect_M3'),
    ('VNP09GA', '1km', 'SurfReflect_M4'),
    ('VNP09GA', '1km', 'SurfReflect_M5'),
    ('VNP09GA', '1km', 'SurfReflect_M7'),
    ('VNP09GA', '1km', 'SurfReflect_M8'),
    ('VNP09GA', '1km', 'SurfReflect_M10'),
    ('VNP09GA', '1km', 'SurfReflect_M11'),
    ('VNP09GA', '1km', 'QF1'),
    ('VNP09GA', '1km', 'SolarZenith'),
    ('VNP09GA', '1km', 'SensorZenith'),
    ('VNP09GA', '1km', 'SolarAzimuth'),
    ('VNP09GA', '1km', 'SensorAzimuth'),
    ('VNP43IA4', '500m', 'NBAR_I1'),
    ('VNP43IA4', '500m', 'NBAR_I2'),
    ('VNP43IA4', '500m', 'NBAR_I3'),
    ('VNP43IA4', '500m', 'QA_I1'),
    ('VNP43IA4', '500m', 'QA_I2'),
    ('VNP43IA4', '500m', 'QA_I3'),
    ('VNP43MA3', '1km', 'WSA_M1'),
    ('VNP43MA3', '1km', 'WSA_M2'),
    ('VNP43MA3', '1km', 'WSA_M3'),
    ('VNP43MA3', '1km', 'WSA_M4'),
    ('VNP43MA3', '1km', 'WSA_M5'),
    ('VNP43MA3', '1km', 'WSA_M7'),
    ('VNP43MA3', '1km', 'WSA_M8'),
    ('VNP43MA3', '1km', 'WSA_M10'),
    ('VNP43MA3', '1km', 'WSA_M11'),
    ('VNP43MA3', '1km', 'BSA_M1'),
    ('VNP43MA3', '1km', 'BSA_M2'),
    ('VNP43MA3', '1km', 'BSA_M3'),
    ('VNP43MA3', '1km', 'BSA_M4'),
    ('VNP43MA3', '1km', 'BSA_M5'),
    ('VNP43MA3', '1km', 'BSA_M7'),
    ('VNP43MA3', '1km', 'BSA_M8'),
    ('VNP43MA3', '1km', 'BSA_M10'),
    ('VNP43MA3', '1km', 'BSA_M11'),
    ('VNP43MA3', '1km', 'QA_M1'),
    ('VNP43MA3', '1km', 'QA_M2'),
    ('VNP43MA3', '1km', 'QA_M3'),
    ('VNP43MA3', '1km', 'QA_M4'),
    ('VNP43MA3', '1km', 'QA_M5'),
    ('VNP43MA3', '1km', 'QA_M7'),
    ('VNP43MA3', '1km', 'QA_M8'),
    ('VNP43MA3', '1km', 'QA_M10'),
    ('VNP43MA3', '1km', 'QA_M11')
), g AS (
  SELECT DISTINCT granule, product, tile, date, grid FROM coarse_granules
), present AS (
  SELECT granule, grid, list_sort(list_distinct(list(l.name))) AS present
  FROM (SELECT granule, grid, unnest(layers) AS l FROM coarse_granules)
  WHERE l.dn IS NOT NULL GROUP BY granule, grid
), joined AS (
  SELECT g.*, coalesce(p.present, []::VARCHAR[]) AS present
  FROM g LEFT JOIN present p ON p.granule = g.granule AND p.grid = g.grid
), missing AS (
  SELECT j.granule, j.grid, list_sort(list(e.layer)) AS missing
  FROM joined j JOIN expected e ON e.product = j.product AND e.grid = j.grid
  WHERE NOT list_contains(j.present, e.layer)
  GROUP BY j.granule, j.grid
)
SELECT j.granule, j.product, j.tile, j.date, j.grid, j.present,
       coalesce(m.missing, []::VARCHAR[]) AS missing, len(coalesce(m.missing, []::VARCHAR[])) = 0 AS complete
FROM joined j LEFT JOIN missing m ON m.granule = j.granule AND m.grid = j.grid
