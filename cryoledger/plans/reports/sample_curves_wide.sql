SELECT * FROM {{sample_curves}}
PIVOT (
    max(cumulative_samples)
    FOR cancer_type IN ('Prostate' AS prostate, 'Renal' AS renal, 'Bladder' AS bladder,
                        'Testicular' AS testicular)
        proc_type IN ('Whole Blood (for DNA)' AS whole_blood, 'Plasma' AS plasma,
                      'Serum' AS serum, 'PAX' AS pax, 'PBMC' AS pbmc)
    GROUP BY collection_day
)
