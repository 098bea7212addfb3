-- The tag reads with the first text of the first frame of each kind.
SELECT *,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TALB')[1].texts[1], '') AS talb,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TPE1')[1].texts[1], '') AS tpe1,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TCON')[1].texts[1], '') AS tcon,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TIT2')[1].texts[1], '') AS tit2,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TRCK')[1].texts[1], '') AS trck,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TDRC')[1].texts[1], '') AS tdrc,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TLEN')[1].texts[1], '') AS tlen,
       nullif(list_filter(frames, lambda f: f.frame_id = 'TPOS')[1].texts[1], '') AS tpos
FROM tag_reads
