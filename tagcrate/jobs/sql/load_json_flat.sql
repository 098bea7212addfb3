${json_songs}
