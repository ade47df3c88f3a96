"""Reference implementations of the text queries in DuckDB SQL.

Each statement returns only the columns determined by the input, omitting those that depend on training or sampling.
"""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_CTE = f"worded AS (SELECT *, {_WORDS.format('text')} AS words FROM documents)"
_LOWERCASE_WORDS_CTE = (
    f"worded AS (SELECT *, {_WORDS.format(_LOWERCASE_TEXT)} AS words FROM documents)"
)


def _word_window_ctes(width: int) -> str:
    """Build the CTEs ``placed`` (each word and its position) and ``windows`` (sliding windows of ``width`` words)."""
    window_spec = f"PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    return f"""
        placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
        windows AS (SELECT doc_id, place, list(word) OVER ({window_spec}) AS content FROM placed
                    QUALIFY len(content) = {width})"""


REPEATED_PASSAGES_SQL = f"""
    WITH {_WORDS_CTE}, {_word_window_ctes(13)},
    later AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS removed FROM later),
    marked AS (SELECT *, lag(removed) OVER (PARTITION BY doc_id ORDER BY place) AS after_removed
               FROM placed LEFT JOIN covered USING (doc_id, place))
    SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256,
           (count(removed) FILTER (after_removed IS NULL))::INTEGER AS n_repeats
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_LOWERCASE_WORDS_CTE}, {_word_window_ctes(4)},
    shingles AS (SELECT doc_id, content FROM windows
                 UNION SELECT doc_id, words FROM worded WHERE len(words) BETWEEN 1 AND 3),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (content)
                           GROUP BY a.doc_id, b.doc_id, a.size, b.size
                           HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (SELECT doc_id, doc_id AS other FROM documents
                UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""

DEDUPLICATED_LINES_SQL = """
    WITH lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
                   FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
    filled AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS body
               FROM lines WHERE body != ''),
    windows AS (SELECT doc_id, place, list(body) OVER ahead AS content, max(place) OVER ahead AS last_place FROM filled
                WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
    later AS (FROM windows WHERE len(content) = 3
              QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS removed FROM later)
    SELECT doc_id, count(line) AS n_lines, count(removed) AS n_removed_lines,
           CASE WHEN n_lines > 0
                THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') END AS text
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS impacts FROM embeddings
                     WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (SELECT q.vec_id AS query_id, c.vec_id,
                      coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(q.impacts, c.impacts)]), 0)::BIGINT AS score
               FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""

QUALITY_MEASURES_SQL = rf"""
    WITH {_WORDS_CTE}, {_word_window_ctes(5)},
    twice AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM twice),
    lined AS (SELECT *, [x FOR x IN string_split(coalesce(text, ''), chr(10))
                         IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines FROM worded)
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(x) FOR x IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY ALL) USING (doc_id)"""
