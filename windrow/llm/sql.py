"""Brute-force DuckDB reference queries for the jobs' output, or its non-approximate columns."""

_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEMPLATE = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_RULE_MATCHES_SQL = f"""
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
  SELECT row_number() OVER () AS row_no, page_id,
         {_LOWER_TEMPLATE.format(text="regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, min([CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding]) AS vector
  FROM embeddings
  WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
  GROUP BY vec_id
), scored AS (
  SELECT q.vec_id AS query_id, r.vec_id,
         CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, r.vector)]), 0) AS BIGINT)
           AS score
  FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id
  WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS (
  SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id,
         {_WORDS_TEMPLATE.format(text=_LOWER_TEMPLATE.format(text="text"))} AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT row_no, shingle
  FROM (
    SELECT row_no, place, total,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
             AS shingle
    FROM (
      SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place,
             len(words) AS total
      FROM worded
    )
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
  )
  WHERE place <= greatest(total - 3, 1)
), sized AS (
  SELECT row_no, doc_id, count(shingle) AS n_shingles
  FROM worded LEFT JOIN shingles USING (row_no)
  GROUP BY ALL
), overlap AS (
  SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL
), links AS (
  SELECT one, other
  FROM overlap JOIN sized a ON a.row_no = one JOIN sized b ON b.row_no = other
  WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(row_no, reached_id) AS (
  SELECT row_no, doc_id FROM sized
  UNION
  SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM sized JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
"""

QUALITY_COUNTS_SQL = rf"""
WITH worded AS (
  SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, coalesce(text, '') AS whole,
         {_WORDS_TEMPLATE.format(text="text")} AS words,
         [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), placed AS (
  SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
  SELECT row_no, place,
         word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
              || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
  FROM placed
  WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
  SELECT row_no, place FROM windows WHERE five IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
  SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
  GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       CAST(coalesce(list_sum([length(word) FOR word IN words]), 0) AS BIGINT) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (row_no)
"""
