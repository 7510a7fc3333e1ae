SELECT clinic, cancer_type, month_end, count(*) AS accruals FROM {{accruals}} GROUP BY ALL
