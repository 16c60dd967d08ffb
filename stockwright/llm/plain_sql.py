"""DuckDB SQL reference implementations of three of the corpus queries.

These are brute-force queries that enumerate every window, run and pair, favoring simplicity over scalability.
"""

BENCHMARK_CONTAMINATION = r"""
WITH pieces AS (
    SELECT doc_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^0-9A-Za-z\x80-\x{10FFFF}]*[0-9A-Za-z\x80-\x{10FFFF}]+') AS found
          FROM documents)
), offsets AS (
    SELECT doc_id, place, sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY place) AS word_end,
           word_end - length(regexp_extract(piece, '[0-9A-Za-z\x80-\x{10FFFF}]+')) AS word_start
    FROM pieces
), texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[0-9a-z\x80-\x{10FFFF}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT is_item, id, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda place: {'start': place, 'phrase': words[place:place + size - 1]}
    ), max_depth := 2)
    FROM texts JOIN (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0)
        ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item ON doc.phrase = item.phrase AND item.is_item AND NOT doc.is_item
), passages AS (
    SELECT doc_id, min(word_start) AS span_start, max(word_end) AS span_end
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS passage
          FROM offsets SEMI JOIN hits USING (doc_id, place))
    GROUP BY doc_id, passage
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce((SELECT string_agg(span_start || ':' || span_end, ',' ORDER BY span_start)
                 FROM passages WHERE passages.doc_id = id), '') AS spans
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
GROUP BY id
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) - 1 AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents WHERE text <> '')
), ahead AS (
    SELECT doc_id, list(content) OVER next_three AS contents, list(place) OVER next_three AS places
    FROM (SELECT *, trim(replace(line, chr(13), ''), ' ') AS content FROM lines)
    WHERE content <> ''
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), common AS (
    SELECT contents[1] AS content FROM ahead GROUP BY ALL HAVING count(DISTINCT doc_id) >= 100
), runs AS (
    SELECT doc_id, array_to_string(contents[:size], chr(10)) AS run, places[1] AS first_line, places[size] AS last_line
    FROM (SELECT *, generate_subscripts(places, 1) AS size FROM ahead)
    WHERE size = 3 OR length(run) >= 100 OR size = 1 AND contents[1] IN (SELECT content FROM common)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place, true AS gone
    FROM (SELECT * FROM runs QUALIFY (doc_id, first_line) > min((doc_id, last_line)) OVER (PARTITION BY run))
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), left(any_value(text), 0)) AS text,
       count(place) AS n_lines, count(gone) AS n_removed_lines,
       coalesce(string_agg(place::VARCHAR, ',' ORDER BY place) FILTER (gone), '') AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda place: words[place:place + 4])) AS shingle
        FROM (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents)
    )
), links AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) = greatest(one.size, other.size) AS is_copy
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), connected AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT connected.doc_id, links.partner FROM connected JOIN links ON connected.partner = links.doc_id
)
SELECT doc_id, (SELECT min(partner) FROM connected WHERE connected.doc_id = links.doc_id) AS class_id,
       count(*) - 1 AS n_links, count(*) FILTER (is_copy) - 1 AS n_copies
FROM links
GROUP BY doc_id
"""
