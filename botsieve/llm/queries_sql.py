"""Unoptimized DuckDB SQL reference implementations for :mod:`botsieve.llm.queries`."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts),
windows AS (
    SELECT doc_id, n, md5(string_agg(word, ' ') OVER ahead) AS content FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
kept AS (
    FROM places LEFT JOIN repeated USING (doc_id, n)
    QUALIFY count(content) OVER (PARTITION BY doc_id ORDER BY n ROWS 34 PRECEDING) = 0
),
joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY n) AS rest
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (doc_id)
"""
