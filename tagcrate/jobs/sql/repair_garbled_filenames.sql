SELECT filename,
       CASE WHEN NOT regexp_matches(filename, '[^\x00-\xFF]')
            THEN try(decode(bytes)) END AS repaired
FROM (SELECT filename,
             unhex(array_to_string(list_transform(
                 string_split(filename, ''),
                 lambda c: printf('%02x', unicode(c) % 256)), '')) AS bytes
      FROM (SELECT DISTINCT filename FROM flat_tags WHERE regexp_matches(filename, '[^\x00-\x7F]')))
