-- The milliseconds `ms` as minutes and seconds.
coalesce(printf('%02d:%02d', ms::BIGINT // 60000, ms::BIGINT // 1000 % 60), 'null:null')
