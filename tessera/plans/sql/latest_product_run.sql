-- Latest product folder name per tile and build, with its date, counter and the number of runs.
WITH n AS (
  SELECT DISTINCT split_part(path, '/', 2) AS name FROM archive_files WHERE path LIKE 'products/%'
), p AS (
  SELECT name, regexp_extract(name, '^FUSED_([^_]+)_([0-9]{8})_([^_]+)_([0-9]+)$', 1) AS tile,
         strptime(regexp_extract(name, '^FUSED_([^_]+)_([0-9]{8})_([^_]+)_([0-9]+)$', 2), '%Y%m%d')::DATE AS date,
         regexp_extract(name, '^FUSED_([^_]+)_([0-9]{8})_([^_]+)_([0-9]+)$', 3) AS build,
         CAST(regexp_extract(name, '^FUSED_([^_]+)_([0-9]{8})_([^_]+)_([0-9]+)$', 4) AS INTEGER) AS counter
  FROM n WHERE regexp_matches(name, '^FUSED_([^_]+)_([0-9]{8})_([^_]+)_([0-9]+)$')
)
SELECT tile, build, max(name) AS latest, arg_max(date, name) AS date, arg_max(counter, name) AS counter,
       CAST(count(*) AS INTEGER) AS n_runs
FROM p GROUP BY tile, build
