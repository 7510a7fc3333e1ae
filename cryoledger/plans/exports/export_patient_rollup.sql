WITH records AS (
    SELECT export_name,
           max(long_value) FILTER (field_name = 'PID') AS pid,
           max(time_value) FILTER (field_name = 'DxDate') AS dx_date,
           max(long_value) FILTER (field_name = 'Grade') AS grade,
           max(time_value) FILTER (field_name = 'VisitDate') AS visit_date,
           max(double_value) FILTER (field_name = 'Marker') AS marker,
           max(long_value) FILTER (field_name = 'Tubes') AS tubes
    FROM {{build_typed_exports}}
    GROUP BY export_name, file_id, record_no
),
patients AS (SELECT DISTINCT pid FROM records WHERE export_name = 'p' AND pid IS NOT NULL),
diagnosed AS (
    SELECT pid, count(*) AS diagnoses, min(dx_date) AS first_dx_date, max(grade) AS top_grade
    FROM records WHERE export_name = 'd' GROUP BY pid
),
seen AS (
    SELECT pid, count(*) AS visits,
           first(marker ORDER BY visit_date DESC, marker DESC)
               FILTER (visit_date IS NOT NULL AND marker IS NOT NULL) AS latest_marker
    FROM records WHERE export_name = 'v' GROUP BY pid
),
sampled AS (
    SELECT pid, count(*) AS specimens, sum(tubes)::BIGINT AS tubes
    FROM records WHERE export_name = 's' GROUP BY pid
)
SELECT pid, coalesce(diagnoses, 0) AS diagnoses, coalesce(visits, 0) AS visits,
       coalesce(specimens, 0) AS specimens, first_dx_date, top_grade, latest_marker, tubes
FROM patients
LEFT JOIN diagnosed USING (pid) LEFT JOIN seen USING (pid) LEFT JOIN sampled USING (pid)
