${tsv_records}
