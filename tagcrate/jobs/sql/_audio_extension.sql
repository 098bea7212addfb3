-- The ending of an entry that is an audio file, else null.
CASE WHEN NOT is_dir
     THEN nullif(regexp_extract(lower(ltrim(entry_name, '.')), '\.(mp3|flac|m4a)$'), '') END
