"""Equivalent DuckDB SQL queries for some of the corpus jobs, over the same input tables."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM runs d JOIN runs i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH RECURSIVE sited AS (
    SELECT doc_id, source, coalesce(source, '') AS host,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), numbered AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM sited)
), keyed AS (
    SELECT doc_id, host, sum(length(bare)) AS size, md5(md5(host) || coalesce(
        string_agg(bare, chr(10) ORDER BY place) FILTER (bare <> ''), '')) AS page
    FROM (SELECT doc_id, host, bare, min(place) AS place FROM numbered GROUP BY ALL)
    GROUP BY doc_id, host
), outlines AS (
    SELECT DISTINCT host, page, size, bare,
           if(length(bare) >= 80, left(bare, 24), bare) AS head,
           if(length(bare) >= 80, right(bare, 24), bare) AS tail
    FROM numbered JOIN keyed USING (doc_id, host)
    WHERE bare <> ''
), pairs AS (
    SELECT DISTINCT page, unnest(hubs) AS hub
    FROM outlines
    JOIN (SELECT host, bare, [min(page), max(page)] AS hubs FROM outlines GROUP BY ALL)
    USING (host, bare)
), hub_ends AS (
    SELECT page AS hub, size AS hub_size, list(head) AS heads, list(tail) AS tails
    FROM outlines GROUP BY page, size
), copies AS (
    SELECT page, hub
    FROM pairs JOIN outlines USING (page) JOIN hub_ends USING (hub)
    GROUP BY page, hub, size, hub_size
    HAVING 10 * sum(length(bare)) FILTER (list_contains(heads, head) OR list_contains(tails, tail))
           >= 9 * greatest(size, hub_size)
), reached(page, root) AS (
    SELECT page, page FROM keyed
    UNION
    SELECT hub, root
    FROM reached JOIN (FROM copies UNION SELECT hub, page FROM copies) USING (page)
    WHERE root < hub
), roots AS (
    SELECT page, min(root) AS root FROM reached GROUP BY page
), counts AS (
    SELECT host, bare, count(DISTINCT root) AS n_pages
    FROM outlines JOIN roots USING (page) GROUP BY ALL
), totals AS (
    SELECT host, count(DISTINCT root) AS host_pages FROM keyed JOIN roots USING (page) GROUP BY ALL
), judged AS (
    SELECT *, coalesce(n_pages >= 3 AND 200 * n_pages > host_pages, false) AS dropped
    FROM numbered JOIN totals USING (host) LEFT JOIN counts USING (host, bare)
)
SELECT doc_id, source,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
       count(*)::INTEGER AS n_lines, count_if(dropped)::INTEGER AS n_dropped
FROM judged
GROUP BY doc_id, source
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * i + 1, 5))::INTEGER + 1, 1
       )), '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM payloads
"""
