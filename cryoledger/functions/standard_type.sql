CASE WHEN $text IN ('PBMC/DNA', 'PBMCs') THEN 'PBMC'
     WHEN $text IN ('PAXgene', 'RNA (Tempus or PAXgene)') THEN 'PAX'
     ELSE $text
END
