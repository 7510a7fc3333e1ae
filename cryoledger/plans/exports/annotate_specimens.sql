WITH records AS (
    SELECT export_name,
           max(long_value) FILTER (field_name = 'PID') AS pid,
           max(text_value) FILTER (field_name = 'VID') AS vid,
           max(text_value) FILTER (field_name = 'SpID') AS sp_id,
           max(time_value::DATE) FILTER (field_name = 'BirthDate') AS born,
           max(time_value::DATE) FILTER (field_name = 'DxDate') AS dx_day,
           max(long_value) FILTER (field_name = 'Grade') AS grade,
           max(text_value) FILTER (field_name = 'Stage') AS stage,
           max(time_value::DATE) FILTER (field_name = 'VisitDate') AS seen,
           max(double_value) FILTER (field_name = 'Marker') AS marker
    FROM {{build_typed_exports}}
    GROUP BY export_name, file_id, record_no
),
findings AS (
    SELECT {{whole_number pid_text}} AS pid, {{typed_timestamp found_text}}::DATE AS found_on
    FROM (
        SELECT max(cell) FILTER (header = 'PID') AS pid_text,
               max(cell) FILTER (header = 'FoundOn') AS found_text
        FROM {{build_mets}} GROUP BY file_id, record_no
    )
),
specimens AS (
    SELECT *, (SELECT min(seen) FROM records
               WHERE export_name = 'v' AND pid = s.pid AND vid = s.vid) AS visit_day
    FROM (SELECT DISTINCT pid, vid, sp_id FROM records WHERE export_name = 's') AS s
    WHERE pid IS NOT NULL AND vid IS NOT NULL AND sp_id IS NOT NULL
)
SELECT s.*,
       (visit_day - (SELECT min(born) FROM records
                     WHERE export_name = 'p' AND pid = s.pid))::INTEGER AS age_days,
       d.dx_day, d.grade, d.stage,
       (SELECT marker FROM records
        WHERE export_name = 'v' AND pid = s.pid AND seen <= visit_day AND marker IS NOT NULL
        ORDER BY seen DESC, marker DESC LIMIT 1) AS marker,
       CASE WHEN visit_day IS NOT NULL
            THEN EXISTS (FROM findings WHERE pid = s.pid AND found_on <= visit_day)
       END AS metastatic
FROM specimens AS s
LEFT JOIN records AS d ON d.export_name = 'd' AND d.pid = s.pid AND d.dx_day <= visit_day
QUALIFY row_number() OVER (
    PARTITION BY s.pid, s.vid, s.sp_id
    ORDER BY d.dx_day DESC, d.grade DESC NULLS LAST, d.stage DESC NULLS LAST) = 1
