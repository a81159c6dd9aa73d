-- Per job: unknown_tile, not_land, no_fine or ok.
WITH r AS (
  SELECT request_id, upper(trim(tile)) AS tile, CAST(overpass_time AS DATE) AS target_date, build, counter
  FROM run_requests
), j AS (
  SELECT min(request_id) AS request_id, tile, target_date, build, counter FROM r GROUP BY ALL
)
SELECT j.request_id, j.tile, j.target_date, j.build, j.counter,
       CASE WHEN u.tile IS NULL THEN 'unknown_tile'
            WHEN NOT coalesce(u.is_land, false) THEN 'not_land'
            WHEN j.tile NOT IN (SELECT DISTINCT tile FROM fine_chunks) THEN 'no_fine'
            ELSE 'ok' END AS status
FROM j LEFT JOIN utm_tiles u ON u.tile = j.tile
