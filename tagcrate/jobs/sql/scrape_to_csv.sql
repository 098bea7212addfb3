SELECT talb AS album, tpe1 AS artist, tcon AS genre, tit2 AS title,
       nullif(split_part(trck, '/', 1), '') AS track, nullif(split_part(tdrc, '-', 1), '') AS year,
       coalesce(tlen, try_cast(trunc(audio_seconds * 1000) AS HUGEINT)::VARCHAR) AS length,
       array_to_string(list_transform(regexp_extract_all(hex(path), '..'),
                                      lambda byte: chr(('0x' || byte)::INT)), '') AS filename
FROM (${read_texts}) JOIN (${reached}) USING (entry_id)
WHERE extension IS NOT NULL AND frames IS NOT NULL AND (tlen IS NOT NULL OR isfinite(audio_seconds))
