"""Reference implementations of selected queries in plain DuckDB SQL. Only tests run these statements."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id, {_TERMS_SQL} AS terms, least(len(terms), 13) AS length FROM benchmark),
windows AS (
    SELECT item_id, length, terms[start:start + length - 1] AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(terms) - length + 1)) AS start FROM items WHERE length > 0)
),
texts AS (SELECT doc_id, {_TERMS_SQL} AS terms FROM documents),
ahead AS (
    SELECT doc_id, place, list(term) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
        AS terms
    FROM (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM texts)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + length)) AS place
    FROM (SELECT doc_id, place, terms[1:length] AS phrase FROM ahead, (SELECT DISTINCT length FROM windows))
    JOIN windows USING (phrase)
),
counts AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(terms) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN counts USING (doc_id)
"""

REPEATED_SUBSTRINGS_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS phrase
    FROM placed
),
starts AS (SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM ahead),
judged AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

# Closed-form water-filling level: the maximum, over all k, of the level from capping the first k sources to saturate.
SOURCE_TARGETS_SQL = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size) AS source_size, 2 * source_size AS cap,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT (sum(1.5 * source_size - cap) OVER () + sum(cap) OVER unclamped) / sum(weight) OVER unclamped AS level
    FROM sources
    WINDOW unclamped AS (ORDER BY cap / weight DESC, source)
)
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

QUALITY_METRICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
        AS phrase
    FROM placed
),
starts AS (SELECT *, place + 4 <= size AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM ahead),
judged AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS again FROM starts),
repeats AS (SELECT doc_id, count(*) AS repeat_words FROM judged WHERE again GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

MATCHING_URL_RULES_SQL = """
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, (
    SELECT max_by(domain || prefix, length(domain || prefix))
    FROM rules WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM urls
"""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
        coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '') AS replies
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(replies) AS loss_chars, sha256(replies) AS loss_sha256
FROM whole
"""
