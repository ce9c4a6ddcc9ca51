-- Every comma-separated piece of each vocabulary body, verbatim, with its position.
SELECT file_id, CAST(generate_subscripts(string_split(body, ','), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(body, ',')) AS piece
FROM vocab_files
