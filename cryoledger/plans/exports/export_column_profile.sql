SELECT export_name, field_name, count(*) AS cells, count(*) - count(shown) AS null_cells,
       count(DISTINCT long_value) + count(DISTINCT double_value) + count(DISTINCT bool_value)
       + count(DISTINCT time_value) + count(DISTINCT text_value) AS distinct_values,
       min(coalesce(long_value::DOUBLE, double_value)) AS min_number,
       max(coalesce(long_value::DOUBLE, double_value)) AS max_number,
       min(time_value) AS min_time, max(time_value) AS max_time
FROM (
    SELECT *, coalesce(long_value::VARCHAR, double_value::VARCHAR, bool_value::VARCHAR,
                       time_value::VARCHAR, text_value) AS shown
    FROM {{build_typed_exports}}
)
GROUP BY export_name, field_name
