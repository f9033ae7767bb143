"""DuckDB queries for the parts of the corpus reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_windows_sql(width: int) -> str:
    return f"""
    texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
    windows AS (
        SELECT doc_id, place, word, count(*) OVER ahead = {width} AS is_full,
               string_agg(word, ' ') OVER ahead AS spelled
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING))"""


REPEATED_PASSAGES = f"""
WITH {_word_windows_sql(50)},
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM (SELECT *, is_full AND doc_id > min(doc_id) OVER (PARTITION BY spelled) AS repeats
          FROM windows))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

QUALITY_COUNTS = rf"""
WITH {_word_windows_sql(8)},
judged AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS again
    FROM (SELECT *, is_full AND count(*) OVER (PARTITION BY doc_id, spelled) > 1 AS twice
          FROM windows)),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(*) FROM judged WHERE again AND doc_id = lined.doc_id) AS n_repeat_words
FROM lined"""
