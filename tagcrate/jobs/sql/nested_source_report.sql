WITH records AS (${doc_songs})
${measures}
