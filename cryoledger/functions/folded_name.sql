translate(trim(regexp_replace($text, '[ \t\r\x{A0}]+', ' ', 'g'), ' '),
          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
