CASE WHEN regexp_full_match($text, ' *[+-]?[0-9]{1,18}(\.0+)? *')
     THEN try_cast(regexp_extract($text, '[+-]?[0-9]+') AS BIGINT)
END
