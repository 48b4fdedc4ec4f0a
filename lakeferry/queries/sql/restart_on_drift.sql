WITH {{data_files}}
SELECT file_id, row_no, op, updated, id, named['site_id'] AS site_id,
       named['arrived_at'] AS arrived_at, named['minutes'] AS minutes, named['outcome'] AS outcome,
       named['mileage'] AS mileage, named['signed_off'] AS signed_off, named['weather'] AS weather,
       named['verdict'] AS verdict, named['crew_size'] AS crew_size
FROM (SELECT *, map_from_entries(cells) AS named FROM data_rows WHERE folder = 'visits')
