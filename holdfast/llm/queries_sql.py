"""DuckDB reference SQL for the corpus query outputs that do not depend on a fitted model."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_CASE_WORDS = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    {_WORD})"""

TEXT_METRICS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest([{{'start': i, 'three': words[i:i + 2]}}
                           FOR i IN range(1, len(words) - 1)], max_depth := 2)
    FROM texts),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id),
lines AS (
    SELECT doc_id, [line FOR line IN string_split(body, chr(10))
                    IF regexp_matches(line, {_WORD})] AS worded
    FROM texts)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(worded) - len(list_distinct(worded)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                               ('0b' || substr(bits, i, 5))::INT + 1, 1)
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN range(1, greatest(len(words) - 2, 2))
                                  IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_CASE_WORDS}, ' end')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
"""DuckDB has no CRC-32, so this query also requires a `folds` table (`doc_id`, `held_out`)."""
