SELECT ${counts} FROM flat_tags
