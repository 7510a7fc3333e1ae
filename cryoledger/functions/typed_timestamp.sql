CASE WHEN regexp_matches($text, '(^ *|/)0000') THEN NULL
     WHEN regexp_full_match($text, ' *\d{4}-\d\d-\d\d *')
     THEN try_strptime(trim($text, ' '), '%Y-%m-%d')
     WHEN regexp_full_match($text, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
     THEN try_strptime(trim($text, ' '), '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match($text, ' *\d\d?/\d\d?/\d{4} *')
     THEN try_strptime(trim($text, ' '), '%m/%d/%Y')
     WHEN regexp_full_match($text, ' *\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d *')
     THEN try_strptime(trim($text, ' '), '%m/%d/%Y %H:%M')
     WHEN regexp_full_match($text, ' *\d\d?/\d\d?/\d\d *')
     THEN try_strptime(regexp_replace(trim($text, ' '), '/(\d\d)$', '/20\1'), '%m/%d/%Y')
END
