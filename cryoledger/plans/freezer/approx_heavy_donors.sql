SELECT pid, count(*) AS available_count, (sum(count(*)) OVER ())::BIGINT AS bank_total
FROM {{available_aliquots}}
GROUP BY pid
QUALIFY available_count > bank_total / 1000
