"""Reference SQL for DuckDB over the raw tables, used to test the Spark jobs.

Each constant is a complete query over views named unigram_lines,
bigram_lines and stopwords, written independently of the Spark plans from
the definitions in the job docstrings.  Counts are cast to BIGINT so they
compare with Spark's longs.
"""

# Tokens are maximal runs free of space, TAB, LF, VT, FF and CR.
_TOKENS = r"regexp_extract_all(value, '[^ \t\n\x0B\f\r]+')"

_LINES = f"""
lines AS (
    SELECT '1gram' AS corpus, line_id, value FROM unigram_lines
    UNION ALL
    SELECT '2gram' AS corpus, line_id, value FROM bigram_lines
),
tok AS (SELECT corpus, line_id, value, {_TOKENS} AS t FROM lines),
split AS (
    SELECT corpus, line_id,
           CASE WHEN len(t) = 5 THEN 1 ELSE 2 END AS arity,
           t[1] AS w1,
           CASE WHEN len(t) = 6 THEN t[2] END AS w2,
           CASE WHEN len(t) = 5 THEN t[2] ELSE t[3] END AS year,
           CASE WHEN len(t) = 5 THEN t[3] ELSE t[4] END AS occ_text
    FROM tok WHERE len(t) IN (5, 6)
),
stop AS (SELECT DISTINCT word FROM stopwords)"""

_KEPT = _LINES + """,
kept AS (
    SELECT corpus, line_id, arity, w1, w2, year,
           left(year, length(year) - 1) || '0-' || left(year, length(year) - 1) || '9' AS decade,
           TRY_CAST(occ_text AS BIGINT) AS occurrences
    FROM split
    WHERE w1 NOT IN (SELECT word FROM stop) AND (w2 IS NULL OR w2 NOT IN (SELECT word FROM stop))
)"""

_COUNTS = _KEPT + """,
uni AS (SELECT w1 AS word, decade, CAST(sum(occurrences) AS BIGINT) AS occurrences
        FROM kept WHERE arity = 1 GROUP BY w1, decade),
bi AS (SELECT w1, w2, decade, CAST(sum(occurrences) AS BIGINT) AS c12
       FROM kept WHERE arity = 2 GROUP BY w1, w2, decade),
tot AS (SELECT decade, CAST(sum(occurrences) AS BIGINT) AS n FROM uni GROUP BY decade)"""

_STATS = _COUNTS + """,
stats AS (
    SELECT b.w1, b.w2, b.decade, b.c12,
           CAST(coalesce(u1.occurrences, 0) AS BIGINT) AS c1,
           CAST(coalesce(u2.occurrences, 0) AS BIGINT) AS c2,
           CAST(coalesce(t.n, -1) AS BIGINT) AS n
    FROM bi b
    LEFT JOIN uni u1 ON u1.word = b.w1 AND u1.decade = b.decade
    LEFT JOIN uni u2 ON u2.word = b.w2 AND u2.decade = b.decade
    LEFT JOIN tot t ON t.decade = b.decade
)"""


def _olnoe(o: str, r: str, k: str) -> str:
    # O * ln(O / E) with E = r * k / n, and 0 * ln 0 = 0.
    return (f"CASE WHEN ({o}) > 0 THEN CAST(({o}) AS DOUBLE) * ln(CAST(({o}) AS DOUBLE) * n "
            f"/ (CAST(({r}) AS DOUBLE) * CAST(({k}) AS DOUBLE))) ELSE 0 END")


_SCORE = (
    "CASE WHEN n > 0 AND c12 >= 0 AND c1 - c12 >= 0 AND c2 - c12 >= 0 AND n - c1 - c2 + c12 >= 0 "
    "THEN round(-(" + " + ".join([
        _olnoe("c12", "c1", "c2"),
        _olnoe("c1 - c12", "c1", "n - c2"),
        _olnoe("c2 - c12", "n - c1", "c2"),
        _olnoe("n - c1 - c2 + c12", "n - c1", "n - c2"),
    ]) + "), 6) + 0.0 END"
)

_SCORED = _STATS + f""",
scored AS (SELECT *, {_SCORE} AS log_lambda FROM stats)"""

_RANKED = _SCORED + """,
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY log_lambda, w1, w2) AS BIGINT) AS rank
    FROM scored WHERE log_lambda IS NOT NULL
)"""

COUNT_UNIGRAMS_SQL = "WITH " + _COUNTS + "\nSELECT word, decade, occurrences FROM uni"
COUNT_BIGRAMS_SQL = "WITH " + _COUNTS + "\nSELECT w1, w2, decade, c12 FROM bi"
COUNT_DECADE_TOTALS_SQL = "WITH " + _COUNTS + "\nSELECT decade, n FROM tot"
COUNT_NGRAMS_BY_DECADE_SQL = "WITH " + _COUNTS + """
SELECT 'unigram' AS kind, word AS w1, CAST(NULL AS VARCHAR) AS w2, decade, occurrences FROM uni
UNION ALL SELECT 'bigram', w1, w2, decade, c12 FROM bi
UNION ALL SELECT 'decade', NULL, NULL, decade, n FROM tot"""

ATTACH_LEFT_COUNTS_SQL = "WITH " + _STATS + "\nSELECT w1, w2, decade, c12, c1 FROM stats"
JOIN_RIGHT_COUNT_SQL = "WITH " + _STATS + "\nSELECT w1, w2, decade, c12, c2 FROM stats"
ATTACH_DECADE_TOTALS_SQL = "WITH " + _STATS + "\nSELECT w1, w2, decade, c12, n FROM stats"
PAIR_STATISTICS_SQL = "WITH " + _STATS + "\nSELECT w1, w2, decade, c12, c1, c2, n FROM stats"

WITH_PROBABILITIES_SQL = "WITH " + _STATS + """
SELECT w1, w2, decade,
       CASE WHEN n <> 0 THEN CAST(c2 AS DOUBLE) / n END AS p,
       CASE WHEN c1 <> 0 THEN CAST(c12 AS DOUBLE) / c1 END AS p1,
       CASE WHEN n - c1 <> 0 THEN CAST(c2 - c12 AS DOUBLE) / (n - c1) END AS p2
FROM stats"""

SCORE_LOG_LIKELIHOOD_SQL = "WITH " + _SCORED + "\nSELECT w1, w2, decade, c12, c1, c2, n, log_lambda FROM scored"

RANK_WITHIN_DECADE_SQL = "WITH " + _RANKED + "\nSELECT w1, w2, decade, c12, c1, c2, n, log_lambda, rank FROM ranked"

RANK_WITHIN_DECADE_LARGEST_SQL = "WITH " + _SCORED + """
SELECT w1, w2, decade, c12, c1, c2, n, log_lambda,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY log_lambda DESC, w1, w2) AS BIGINT) AS rank
FROM scored WHERE log_lambda IS NOT NULL"""

TOP_K_PER_DECADE_SQL = RANK_WITHIN_DECADE_SQL + "\nWHERE rank <= 100"

TOP_COLLOCATIONS_SQL = "WITH " + _RANKED + """
SELECT decade, w1 || ' ' || w2 AS bigram, log_lambda, rank FROM ranked WHERE rank <= 100"""

FORMAT_REPORT_SQL = "WITH " + _RANKED + """
SELECT decade, w1 || ' ' || w2 AS bigram, log_lambda FROM ranked WHERE rank <= 100"""

TOP_COLLOCATIONS_LARGEST_SQL = "WITH " + _SCORED + """,
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY log_lambda DESC, w1, w2) AS BIGINT) AS rank
           FROM scored WHERE log_lambda IS NOT NULL)
SELECT decade, w1 || ' ' || w2 AS bigram, log_lambda, rank FROM ranked WHERE rank <= 100"""

IMPOSSIBLE_COUNT_PAIRS_SQL = "WITH " + _STATS + """
SELECT * FROM (
    SELECT w1, w2, decade, c12, c1, c2, n,
           CASE WHEN n <= 0 THEN 'no_total' WHEN c12 > c1 THEN 'left_short'
                WHEN c12 > c2 THEN 'right_short' WHEN n - c1 - c2 + c12 < 0 THEN 'overfull' END AS reason
    FROM stats) WHERE reason IS NOT NULL"""

GHOST_WORD_PAIRS_SQL = "WITH " + _COUNTS + """
SELECT b.w1, b.w2, b.decade, b.c12,
       CASE WHEN u1.word IS NULL AND u2.word IS NULL THEN 'both' WHEN u1.word IS NULL THEN 'left' ELSE 'right' END AS missing
FROM bi b
LEFT JOIN uni u1 ON u1.word = b.w1 AND u1.decade = b.decade
LEFT JOIN uni u2 ON u2.word = b.w2 AND u2.decade = b.decade
WHERE u1.word IS NULL OR u2.word IS NULL"""

DROP_UNIGRAM_STOPWORDS_SQL = "WITH " + _KEPT + """
SELECT line_id, w1 AS word, year, occurrences FROM kept WHERE arity = 1"""

DROP_BIGRAM_STOPWORDS_SQL = "WITH " + _KEPT + """
SELECT line_id, w1, w2, year, occurrences FROM kept WHERE arity = 2"""

WITH_DECADE_SQL = "WITH " + _LINES + """
SELECT DISTINCT year, left(year, length(year) - 1) || '0-' || left(year, length(year) - 1) || '9' AS decade FROM split"""

UNION_CORPORA_SQL = "SELECT line_id, value FROM unigram_lines UNION ALL SELECT line_id, value FROM bigram_lines"

READ_STOPWORDS_SQL = "SELECT DISTINCT list, word FROM stopwords"
UNION_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopwords"

DEDUPE_NGRAM_RECORDS_SQL = """
SELECT DISTINCT corpus, line_id, shard, value, ingested_at FROM (
    SELECT '1gram' AS corpus, line_id, shard, value, ingested_at FROM unigram_lines
    UNION ALL SELECT '2gram', line_id, shard, value, ingested_at FROM bigram_lines)"""

SHARD_INGEST_SUMMARY_SQL = """
SELECT corpus, shard, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT line_id) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT line_id) AS BIGINT) AS repeats,
       min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival,
       CAST(count(*) - count(ingested_at) AS BIGINT) AS null_arrivals
FROM (SELECT '1gram' AS corpus, shard, line_id, ingested_at FROM unigram_lines
      UNION ALL SELECT '2gram', shard, line_id, ingested_at FROM bigram_lines)
GROUP BY corpus, shard"""

# Every line of both tables with its tokens, words, count text and stop flag.
_CLASSIFIED = f"""
lines AS (
    SELECT '1gram' AS corpus, line_id, value FROM unigram_lines
    UNION ALL
    SELECT '2gram' AS corpus, line_id, value FROM bigram_lines
),
stop AS (SELECT DISTINCT word FROM stopwords),
tok AS (SELECT corpus, line_id, value, {_TOKENS} AS t FROM lines),
cls AS (
    SELECT corpus, line_id, value, len(t) AS n_tokens, t[1] AS w1,
           CASE WHEN len(t) = 6 THEN t[2] END AS w2,
           CASE WHEN len(t) = 5 THEN t[2] WHEN len(t) = 6 THEN t[3] END AS year,
           CASE WHEN len(t) = 5 THEN t[3] WHEN len(t) = 6 THEN t[4] END AS occ_text
    FROM tok
),
flagged AS (
    SELECT *,
           coalesce(w1 IN (SELECT word FROM stop), false)
           OR coalesce(w2 IN (SELECT word FROM stop), false) AS is_stop,
           coalesce(regexp_full_match(occ_text, '[+-]?[0-9]+') AND TRY_CAST(occ_text AS BIGINT) IS NOT NULL, false)
               AS is_int
    FROM cls
)"""

QUARANTINE_MALFORMED_LINES_SQL = "WITH " + _CLASSIFIED + """
SELECT corpus, line_id, value, reason FROM (
    SELECT *, CASE WHEN n_tokens = 0 THEN 'blank'
                   WHEN n_tokens NOT IN (5, 6) THEN 'token_count'
                   WHEN (corpus = '1gram' AND n_tokens = 6) OR (corpus = '2gram' AND n_tokens = 5) THEN 'misplaced'
                   WHEN NOT is_stop AND NOT is_int THEN 'bad_count' END AS reason
    FROM flagged) WHERE reason IS NOT NULL"""

LINE_CATEGORY_SUMMARY_SQL = "WITH " + _CLASSIFIED + """
SELECT corpus, category, CAST(count(*) AS BIGINT) AS lines,
       CAST(CASE WHEN category IN ('unigram', 'bigram') THEN sum(TRY_CAST(occ_text AS BIGINT)) END AS BIGINT)
           AS occurrences
FROM (SELECT *, CASE WHEN n_tokens = 0 THEN 'blank' WHEN n_tokens NOT IN (5, 6) THEN 'other_token_count'
                     WHEN is_stop THEN 'stop_word' WHEN n_tokens = 5 THEN 'unigram' ELSE 'bigram' END AS category
      FROM flagged)
GROUP BY corpus, category"""

STOPWORD_HIT_COUNTS_SQL = "WITH " + _CLASSIFIED + """,
entries AS (SELECT DISTINCT list, word FROM stopwords)
SELECT e.list, e.word,
       CAST((SELECT count(*) FROM cls WHERE n_tokens = 5 AND cls.w1 = e.word) AS BIGINT) AS unigram_hits,
       CAST((SELECT count(*) FROM cls WHERE n_tokens = 6 AND (cls.w1 = e.word OR cls.w2 = e.word)) AS BIGINT)
           AS bigram_hits
FROM entries e"""

STOPWORD_MASS_BY_DECADE_SQL = "WITH " + _CLASSIFIED + """,
uni AS (SELECT *, left(year, length(year) - 1) || '0-' || left(year, length(year) - 1) || '9' AS decade
        FROM flagged WHERE n_tokens = 5)
SELECT decade,
       CAST(coalesce(sum(CASE WHEN NOT is_stop THEN TRY_CAST(occ_text AS BIGINT) END), 0) AS BIGINT) AS kept_occurrences,
       CAST(count(*) FILTER (WHERE is_stop) AS BIGINT) AS stop_lines,
       CAST(coalesce(sum(CASE WHEN is_stop AND is_int THEN TRY_CAST(occ_text AS BIGINT) END), 0) AS BIGINT)
           AS stop_occurrences,
       CAST(count(*) FILTER (WHERE is_stop AND NOT is_int) AS BIGINT) AS unparsed_stop_lines
FROM uni GROUP BY decade"""

ODD_DECADE_LABELS_SQL = "WITH " + _KEPT + """
SELECT decade, CASE WHEN arity = 1 THEN 'unigram' ELSE 'bigram' END AS kind,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM kept
WHERE NOT (regexp_full_match(decade, '[0-9]{3}0-[0-9]{3}9') AND substr(decade, 1, 3) = substr(decade, 6, 3))
GROUP BY ALL"""

TOP_UNIGRAMS_PER_DECADE_SQL = "WITH " + _COUNTS + """
SELECT decade, word, occurrences, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY occurrences DESC, word) AS BIGINT) AS rank
    FROM uni) WHERE rank <= 100"""

NEW_TOP_COLLOCATIONS_SQL = "WITH " + _RANKED + """,
report AS (SELECT decade, w1 || ' ' || w2 AS bigram, log_lambda, rank FROM ranked WHERE rank <= 100)
SELECT r.decade, r.bigram, r.log_lambda, r.rank FROM report r
WHERE regexp_full_match(r.decade, '[0-9]{3}0-[0-9]{3}9') AND substr(r.decade, 1, 3) = substr(r.decade, 6, 3)
  AND NOT EXISTS (
    SELECT 1 FROM report p
    WHERE p.bigram = r.bigram
      AND p.decade = CAST(CAST(substr(r.decade, 1, 3) AS INTEGER) - 1 AS VARCHAR) || '0-'
                     || CAST(CAST(substr(r.decade, 1, 3) AS INTEGER) - 1 AS VARCHAR) || '9')"""

DROPPED_TOP_COLLOCATIONS_SQL = "WITH " + _RANKED + """,
report AS (SELECT decade, w1 || ' ' || w2 AS bigram, log_lambda, rank FROM ranked WHERE rank <= 100),
labelled AS (SELECT *, CAST(CAST(substr(decade, 1, 3) AS INTEGER) + 1 AS VARCHAR) AS np FROM report
             WHERE regexp_full_match(decade, '[0-9]{3}0-[0-9]{3}9') AND substr(decade, 1, 3) = substr(decade, 6, 3))
SELECT r.decade, r.bigram, r.log_lambda, r.rank FROM labelled r
WHERE EXISTS (SELECT 1 FROM report n WHERE n.decade = r.np || '0-' || r.np || '9')
  AND NOT EXISTS (SELECT 1 FROM report n WHERE n.decade = r.np || '0-' || r.np || '9' AND n.bigram = r.bigram)"""

DECADE_SUMMARY_SQL = "WITH " + _SCORED + """,
w AS (SELECT decade, count(*) AS words, sum(occurrences) AS n FROM uni GROUP BY decade),
p AS (SELECT decade, count(*) AS pairs, sum(c12) AS bigram_occurrences, count(log_lambda) AS scored_pairs
      FROM scored GROUP BY decade)
SELECT coalesce(w.decade, p.decade) AS decade, CAST(w.n AS BIGINT) AS n,
       CAST(coalesce(w.words, 0) AS BIGINT) AS words, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs,
       CAST(coalesce(p.bigram_occurrences, 0) AS BIGINT) AS bigram_occurrences,
       CAST(coalesce(p.scored_pairs, 0) AS BIGINT) AS scored_pairs,
       CAST(coalesce(p.pairs, 0) - coalesce(p.scored_pairs, 0) AS BIGINT) AS null_pairs
FROM w FULL OUTER JOIN p ON w.decade = p.decade"""

PAIR_SCORE_TREND_SQL = "WITH " + _RANKED + """,
top AS (SELECT w1, w2, decade, rank FROM ranked WHERE rank <= 100),
pairs AS (SELECT DISTINCT w1, w2 FROM top)
SELECT s.w1, s.w2, s.decade, s.c12, s.log_lambda, t.rank
FROM scored s JOIN pairs USING (w1, w2)
LEFT JOIN top t ON t.w1 = s.w1 AND t.w2 = s.w2 AND t.decade = s.decade"""

TOP_PARTNERS_OF_WORD_SQL = "WITH " + _SCORED + """,
word AS (SELECT w1 FROM bi GROUP BY w1 ORDER BY sum(c12) DESC, w1 LIMIT 1)
SELECT decade, w2, c12, log_lambda, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY log_lambda, w2) AS BIGINT) AS rank
    FROM scored WHERE w1 = (SELECT w1 FROM word) AND log_lambda IS NOT NULL) WHERE rank <= 100"""

WRITE_STAGE_TABLE_SQL = "WITH " + _STATS + """
SELECT concat_ws(chr(9), w1, w2, decade, CAST(c12 AS VARCHAR), CAST(c1 AS VARCHAR), CAST(c2 AS VARCHAR),
                 CAST(n AS VARCHAR)) AS line
FROM stats"""

CONVERT_NGRAM_RECORDS_SQL = """
SELECT '1gram' AS corpus, line_id, value FROM unigram_lines
UNION ALL SELECT '2gram', line_id, value FROM bigram_lines"""

_ALL_LINES = ("SELECT '1gram' AS corpus, line_id, value FROM unigram_lines\n    UNION ALL\n"
              "    SELECT '2gram' AS corpus, line_id, value FROM bigram_lines")


def deduplicated(sql: str) -> str:
    """The same query over the line tables with repeated (corpus, line_id) rows counted once."""
    assert _ALL_LINES in sql
    return sql.replace(_ALL_LINES, f"SELECT DISTINCT * FROM ({_ALL_LINES})")


TOP_COLLOCATIONS_DEDUPLICATED_SQL = deduplicated(TOP_COLLOCATIONS_SQL)

_SPLIT_ALL = "WITH " + _LINES + ", typed AS (SELECT line_id, t, len(t) AS size FROM tok WHERE len(t) IN (5, 6))"


def _integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


PARSE_NGRAM_LINES_SQL = "WITH " + _LINES + f"""
SELECT line_id, CAST(arity AS INTEGER) AS arity, w1, w2, year, {_integer('occ_text')} AS occurrences FROM split"""
READ_TYPED_NGRAM_RECORDS_SQL = _SPLIT_ALL + f"""
SELECT CASE WHEN size = 5 THEN t[1] ELSE t[1] || chr(9) || t[2] END AS gram, t[size - 3] AS year,
       {_integer('t[size - 2]')} AS occurrences, {_integer('t[size - 1]')} AS pages, {_integer('t[size]')} AS books
FROM typed"""

_RECENT = [("unigram_lines", "recent_unigram_lines"), ("bigram_lines", "recent_bigram_lines")]


def over_recent(sql: str) -> str:
    """The same query over the recent corpus."""
    for table, recent in _RECENT:
        sql = sql.replace(f"FROM {table}", f"FROM {recent}")
    return sql


RANK_RECENT_WITHIN_DECADE_SQL = over_recent(RANK_WITHIN_DECADE_SQL)

CORPUS_KEYWORDS_SQL = f"""
WITH main AS ({COUNT_UNIGRAMS_SQL}), recent AS ({over_recent(COUNT_UNIGRAMS_SQL)}),
words AS (SELECT coalesce(m.word, r.word) AS word, coalesce(m.decade, r.decade) AS decade,
                 coalesce(m.occurrences, 0) AS a, coalesce(r.occurrences, 0) AS b
          FROM main m FULL JOIN recent r ON m.word = r.word AND m.decade = r.decade),
totals AS (SELECT decade, CAST(sum(a) AS BIGINT) AS n1, CAST(sum(b) AS BIGINT) AS n2 FROM words GROUP BY decade),
stats AS (SELECT word, decade, a, b, n1, n2, a AS c12, n1 AS c1, a + b AS c2, n1 + n2 AS n
          FROM words JOIN totals USING (decade) WHERE n1 > 0 AND n2 > 0),
scored AS (SELECT *, {_SCORE} AS log_lambda FROM stats),
ranked AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY log_lambda, word) AS rank
           FROM scored WHERE log_lambda IS NOT NULL)
SELECT decade, word, a AS main_occurrences, b AS recent_occurrences, log_lambda, rank,
       CASE WHEN CAST(a AS HUGEINT) * n2 > CAST(b AS HUGEINT) * n1 THEN 'main'
            WHEN CAST(a AS HUGEINT) * n2 < CAST(b AS HUGEINT) * n1 THEN 'recent' END AS more_in
FROM ranked WHERE rank <= 100"""

WORD_PARTNER_DRIFT_SQL = "WITH " + _STATS + """,
partners AS (
    SELECT w1 AS word, w2, CAST(left(decade, 4) AS INTEGER) AS start, decade,
           ln(CAST(c12 AS DOUBLE) * n / (CAST(c1 AS DOUBLE) * c2)) AS weight
    FROM stats
    WHERE regexp_full_match(decade, '[0-9]{3}0-[0-9]{3}9') AND left(decade, 3) = substring(decade, 6, 3)
      AND c1 > 0 AND c2 > 0 AND n > 0 AND CAST(c12 AS HUGEINT) * n > CAST(c1 AS HUGEINT) * c2),
sizes AS (SELECT word, decade, start, count(*) AS partners, sqrt(sum(weight * weight)) AS norm
          FROM partners GROUP BY word, decade, start),
shared AS (SELECT a.word, a.start, count(*) AS shared, sum(a.weight * b.weight) AS dot
           FROM partners a JOIN partners b ON a.word = b.word AND a.w2 = b.w2 AND a.start = b.start + 10
           GROUP BY a.word, a.start)
SELECT a.word, a.decade, a.partners, b.partners AS previous_partners, coalesce(s.shared, 0) AS shared_partners,
       coalesce(s.dot / (a.norm * b.norm), 0.0) AS similarity
FROM sizes a JOIN sizes b ON a.word = b.word AND a.start = b.start + 10
LEFT JOIN shared s ON s.word = a.word AND s.start = a.start"""

WORD_FREQUENCY_TREND_SQL = "WITH " + _KEPT + """,
yearly AS (SELECT w1 AS word, year, CAST(sum(occurrences) AS BIGINT) AS occurrences
           FROM kept WHERE arity = 1 AND regexp_full_match(year, '[0-9]{4}') GROUP BY w1, year),
totals AS (SELECT year, sum(occurrences) AS total FROM yearly GROUP BY year HAVING sum(occurrences) > 0),
shares AS (SELECT word, year, occurrences, CAST(occurrences AS DOUBLE) / total AS share FROM yearly JOIN totals USING (year)),
near AS (SELECT a.year, count(*) AS years FROM totals a JOIN totals b
         ON abs(CAST(a.year AS INTEGER) - CAST(b.year AS INTEGER)) <= 3 GROUP BY a.year)
SELECT s.word, s.year, s.occurrences, s.share, sum(o.share) / any_value(years) AS smoothed_share
FROM shares s JOIN near USING (year)
JOIN shares o ON o.word = s.word AND abs(CAST(o.year AS INTEGER) - CAST(s.year AS INTEGER)) <= 3
GROUP BY s.word, s.year, s.occurrences, s.share"""


# The same report with each line counted in every ten-year span that holds its year, named by its last year.
_SPANS = """,
years AS (SELECT DISTINCT year AS ending FROM kept WHERE regexp_full_match(year, '[0-9]{4}')),
spans AS (SELECT arity, w1, w2, ending AS decade, occurrences FROM kept
          JOIN years ON CAST(ending AS INTEGER) - CAST(year AS INTEGER) BETWEEN 0 AND 9
          WHERE regexp_full_match(year, '[0-9]{4}'))"""
SLIDING_DECADES_SQL = "SELECT decade AS last_year, bigram, log_lambda, rank FROM (" + TOP_COLLOCATIONS_SQL.replace(
    _KEPT, _KEPT + _SPANS).replace("FROM kept WHERE arity", "FROM spans WHERE arity") + ")"

_PAIRS = """SELECT w1, w2, left(year, length(year) - 1) || '0-' || left(year, length(year) - 1) || '9' AS decade,
       CAST(sum(occurrences) AS BIGINT) AS c FROM ({}) WHERE arity = 2 AND occurrences > 0 GROUP BY ALL"""
NEXT_WORD_MODEL_SQL = f"""
WITH main AS ({_PAIRS.format(PARSE_NGRAM_LINES_SQL)}), recent AS ({_PAIRS.format(over_recent(PARSE_NGRAM_LINES_SQL))}),
firsts AS (SELECT decade, w1, sum(c) AS total, count(*) AS after FROM main GROUP BY ALL),
seconds AS (SELECT decade, w2, count(*) AS before FROM main GROUP BY ALL),
decades AS (SELECT decade, count(*) AS pairs, count(DISTINCT w2) AS words FROM main GROUP BY decade),
bases AS (SELECT r.*, m.c AS seen, total, after,
                 (greatest(coalesce(before, 0) - 0.75, 0) + CAST(0.75 AS DOUBLE) * words / (words + 1)) / pairs AS base
          FROM recent r JOIN decades USING (decade) LEFT JOIN main m USING (decade, w1, w2)
          LEFT JOIN firsts USING (decade, w1) LEFT JOIN seconds USING (decade, w2)),
rated AS (SELECT *, CASE WHEN total IS NULL THEN base
                         ELSE (greatest(coalesce(seen, 0) - 0.75, 0) + CAST(0.75 AS DOUBLE) * after * base) / total END AS p FROM bases)
SELECT decade, CAST(sum(c) AS BIGINT) AS test_occurrences, CAST(sum(CASE WHEN seen IS NULL THEN c ELSE 0 END) AS BIGINT) AS unseen_occurrences,
       exp(-sum(c * ln(p)) / sum(c)) AS perplexity
FROM rated GROUP BY decade"""
