"""DuckDB SQL equivalents of the corpus jobs, limited to the output columns that can be expressed in SQL."""


def _build_words_sql(table: str, key_column: str) -> str:
    lowercase_expr = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"SELECT {key_column}, regexp_extract_all({lowercase_expr}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {table}"


EXACT_CONTAMINATION_SQL = f"""
    WITH docs AS ({_build_words_sql("documents", "doc_id")}), items AS ({_build_words_sql("benchmark", "item_id")}),
    windows AS (
        SELECT item_id, words[place : place + 9] AS words
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items)
        WHERE len(words) > 0),
    onward AS (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
    runs AS (
        SELECT doc_id, place, words[1 : width] AS words
        FROM (SELECT *, unnest((SELECT list(DISTINCT len(words)) FROM windows)) AS width FROM onward)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(words))) AS place
        FROM runs JOIN windows USING (words))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

QUALITY_METRICS_SQL = r"""
    WITH docs AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER onward AS run
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)),
    repeats AS (
        SELECT doc_id, count(DISTINCT place) AS repeated
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place
              FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM docs LEFT JOIN repeats USING (doc_id)"""
