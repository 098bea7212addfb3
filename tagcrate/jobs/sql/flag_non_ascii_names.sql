SELECT entry_id, entry_name,
       array_to_string(list_transform(regexp_extract_all(hex(entry_name), '..'),
                                      lambda byte: chr(('0x' || byte)::INT)), '') AS recorded_name
FROM dir_entries WHERE regexp_matches(entry_name, '[^\x00-\x7F]')
