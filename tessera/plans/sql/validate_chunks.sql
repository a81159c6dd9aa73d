-- Every stored segment or layer that cannot be decoded, with its reason.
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
), fine_bad AS (
  SELECT 'fine' AS source, chunk_id, NULL::VARCHAR AS layer,
         CASE WHEN dn IS NULL THEN 'null_dn' WHEN len(dn) <> width THEN 'bad_length' END AS reason
  FROM fine_chunks
), fine_rep AS (
  SELECT 'fine' AS source, chunk_id, NULL::VARCHAR AS layer, 'repeat' AS reason
  FROM fine_chunks GROUP BY chunk_id HAVING count(*) > 1
), lay AS (
  SELECT chunk_id, width, unnest(layers) AS l FROM coarse_granules
), layer_bad AS (
  SELECT 'coarse' AS source, chunk_id, l.name AS layer,
         CASE WHEN l.dn IS NULL THEN 'null_dn' WHEN len(l.dn) <> width THEN 'bad_length' END AS reason
  FROM lay
), missing AS (
  SELECT 'coarse' AS source, c.chunk_id, e.layer, 'missing_layer' AS reason
  FROM coarse_granules c JOIN expected e ON e.product = c.product AND e.grid = c.grid
  WHERE NOT list_contains(coalesce([x.name FOR x IN c.layers], []::VARCHAR[]), e.layer)
), coarse_rep AS (
  SELECT 'coarse' AS source, chunk_id, NULL::VARCHAR AS layer, 'repeat' AS reason
  FROM coarse_granules GROUP BY chunk_id HAVING count(*) > 1
)
SELECT DISTINCT source, chunk_id, layer, reason FROM (
  SELECT * FROM fine_bad WHERE reason IS NOT NULL
  UNION ALL SELECT * FROM fine_rep
  UNION ALL SELECT * FROM layer_bad WHERE reason IS NOT NULL
  UNION ALL SELECT * FROM missing
  UNION ALL SELECT * FROM coarse_rep
)
