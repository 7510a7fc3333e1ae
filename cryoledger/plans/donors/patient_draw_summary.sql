SELECT pid, max(collection_date) AS last_collection_date,
       sum(volume_drawn) FILTER (collection_date >= DATE '2024-07-01' - 56) AS volume_drawn_8wk,
       nullif(count(*) FILTER (proc_type = 'Whole Blood (for DNA)'), 0) AS whole_blood,
       nullif(count(*) FILTER (proc_type = 'Plasma'), 0) AS plasma,
       nullif(count(*) FILTER (proc_type = 'Serum'), 0) AS serum,
       nullif(count(*) FILTER (proc_type = 'PAX'), 0) AS pax,
       nullif(count(*) FILTER (proc_type = 'PBMC'), 0) AS pbmc,
       nullif(count(*) FILTER (coalesce(proc_type, '')
           NOT IN ('Whole Blood (for DNA)', 'Plasma', 'Serum', 'PAX', 'PBMC')), 0) AS other_types
FROM {{build_draws}}
WHERE pid IS NOT NULL
GROUP BY pid
