"""DuckDB SQL equivalents of selected corpus jobs, excluding columns produced by a trained model."""

URL_RULES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       max_by(r.verdict, length(r.host || r.path)) AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

LICENSE_NAMES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), named AS (
    SELECT doc_id, len(w) AS n_words, list_transform(range(1, len(w)), lambda i: CASE
        WHEN w[i : i + 1] = ['mit', 'license'] THEN 'mit'
        WHEN w[i : i + 1] = ['apache', 'license'] THEN 'apache'
        WHEN w[i : i + 2] = ['general', 'public', 'license'] THEN 'gpl' END) AS names
    FROM split
), placed AS (
    SELECT *, list_filter(range(len(names)), lambda i: names[i + 1] IS NOT NULL) AS places FROM named
)
SELECT doc_id, n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(names)), ','), '') AS base_labels
FROM placed
"""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
           string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""
