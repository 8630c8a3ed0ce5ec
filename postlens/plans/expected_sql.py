"""Expected results in SQL for the batch jobs, written for DuckDB.

Each constant states what one job returns, over the input tables registered
as views under their own names (``messages``, ``dictionary``, ``lexicon``,
``seen_words``, ``watch_tags``). The tests run them in DuckDB and compare the
rows with the Spark job's rows. They are written independently of the Spark
plans: edit distances are computed pair by pair on candidates that share a
prefix or suffix, not through deletion keys.

DuckDB differs from Spark in three places, handled here:

- ``lower('İ')`` keeps one code point in DuckDB; Spark gives 'i' plus U+0307.
- ``levenshtein`` counts bytes in DuckDB. Normalized words are printable
  ASCII, so every non-ASCII character of a word-list entry is replaced by
  U+0001, which no word holds; the byte distance then equals the distance
  over code points.
- ``sum`` of BIGINT returns HUGEINT; results are cast back.
"""

from __future__ import annotations

# Characters the tokenizer deletes (same set as the Spark jobs use).
_DROP = r"[!-/0-9:;=?^_`|~\t\n\x0B\f\r]"
# Emoji code points removed by normalization.
_EMOJI = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{2300}-\x{23FF}\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}]"

_POSTS = f"""
m AS (
  SELECT message_id, any_value(value) AS value, any_value(received_at) AS received_at
  FROM messages GROUP BY message_id
),
pv AS (
  SELECT message_id, received_at, value,
    CASE WHEN value IS NULL THEN true
         WHEN NOT json_valid(value) THEN true
         ELSE json_type(value) <> 'OBJECT' END AS corrupt
  FROM m
),
posts AS (
  SELECT message_id, received_at, value, corrupt,
    CASE WHEN NOT corrupt THEN json_extract_string(value, '$.id_str') END AS id_str,
    CASE WHEN NOT corrupt THEN json_extract_string(value, '$.created_at') END AS created_at,
    CASE WHEN NOT corrupt THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN NOT corrupt THEN json_extract_string(value, '$.lang') END AS lang,
    CASE WHEN NOT corrupt THEN json_extract_string(value, '$.user.location') END AS location,
    CASE WHEN NOT corrupt THEN json_extract_string(value, '$.user.screen_name') END AS screen_name
  FROM pv
)"""

_TOKENS = f"""{_POSTS},
raw_tokens AS (
  SELECT message_id, lang, location, received_at,
    unnest(string_split(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '{_DROP}', '', 'g'), ' ')) AS word
  FROM posts WHERE text IS NOT NULL
),
tokens AS (SELECT message_id, lang, location, received_at, word FROM raw_tokens WHERE word <> ''),
norm_step AS (
  SELECT message_id, lang, location,
    strip_accents(replace(replace(lower(regexp_replace(regexp_replace(word, '{_EMOJI}', '', 'g'),
      '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), 'ł', 'l'), 'Ł', 'L')) AS word
  FROM tokens
),
normalized AS (SELECT message_id, lang, location, word FROM norm_step WHERE regexp_full_match(word, '[ -~]+'))"""

_UNKNOWN = f"""{_TOKENS},
unknown AS (
  SELECT message_id, lang, word FROM normalized n
  WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.entry = n.word)
)"""


def _near(left: str, left_col: str, right: str, right_col: str, max_distance: int = 1) -> str:
    """Candidate pairs within ``max_distance``, by direct comparison.

    For one edit, candidates share their first two or last two characters
    or are both short; for two edits, lengths differ by at most two.
    """
    ascii_right = f"regexp_replace(r.{right_col}, '[^\\x00-\\x7F]', chr(1), 'g')"
    dist = f"levenshtein(l.{left_col}, {ascii_right})"
    if max_distance == 1:
        block = (
            f"(abs(length(l.{left_col}) - length(r.{right_col})) <= 1) AND ("
            f"left(l.{left_col}, 2) = left(r.{right_col}, 2) OR right(l.{left_col}, 2) = right(r.{right_col}, 2)"
            f" OR (length(l.{left_col}) <= 3 AND length(r.{right_col}) <= 3))"
        )
    else:
        block = f"abs(length(l.{left_col}) - length(r.{right_col})) <= {max_distance}"
    return f"SELECT l.*, r.*, {dist} AS distance FROM {left} l JOIN {right} r ON {block} WHERE {dist} <= {max_distance}"


_HITS = f"""{_TOKENS},
lex AS (SELECT entry AS term FROM lexicon),
hits AS ({_near("normalized", "word", "lex", "term")})"""

_CORRECTIONS = f"""{_UNKNOWN},
uw AS (SELECT DISTINCT word FROM unknown),
dict AS (SELECT entry AS correction FROM dictionary),
pairs AS ({_near("uw", "word", "dict", "correction")}),
corrections AS (
  SELECT u.message_id, u.word AS original, p.correction, p.distance
  FROM unknown u JOIN pairs p ON u.word = p.word WHERE p.distance = 1
)"""

TOP_WORDS_SQL = f"""WITH {_TOKENS}
SELECT word, count(*) AS frequency FROM tokens WHERE length(word) > 3
GROUP BY word ORDER BY frequency DESC, word LIMIT 10"""

WORD_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT word, count(*) AS frequency FROM tokens GROUP BY word"""

TOTAL_WORDS_SQL = f"""WITH {_TOKENS}
SELECT count(*) AS total FROM tokens"""

POST_COUNT_SQL = "SELECT count(DISTINCT message_id) AS total FROM messages"

TOKENIZE_POSTS_SQL = f"""WITH {_TOKENS}
SELECT message_id, word FROM tokens"""

STRIP_EMOJI_SQL = f"""WITH {_TOKENS}
SELECT message_id, regexp_replace(word, '{_EMOJI}', '', 'g') AS word FROM tokens"""

KEEP_ASCII_TOKENS_SQL = f"""WITH {_TOKENS}
SELECT message_id, word FROM tokens WHERE regexp_full_match(word, '[ -~]+')"""

NORMALIZE_TOKENS_SQL = f"""WITH {_TOKENS}
SELECT message_id, word FROM normalized"""

PARSE_POSTS_SQL = f"""WITH {_POSTS}
SELECT message_id, id_str, created_at, text, lang, location, corrupt FROM posts"""

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {_POSTS}
SELECT message_id, received_at, value, CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM posts WHERE corrupt"""

PROJECT_POSTS_SQL = f"""WITH {_POSTS}
SELECT message_id, text, location FROM posts WHERE NOT corrupt"""

FILTER_LANGUAGE_SQL = f"""WITH {_POSTS}
SELECT message_id, lang, text FROM posts WHERE NOT corrupt AND lang = 'en'"""

_TAGS = """tags AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(tag, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^#', '')) AS tag
  FROM watch_tags WHERE active
),
live_tags AS (SELECT tag FROM tags WHERE tag <> '')"""

_MENTION = """regexp_matches(p.text, '(?i)(^|[^A-Za-z0-9])' || regexp_escape(t.tag) || '($|[^A-Za-z0-9])')"""

TRACK_KEYWORDS_SQL = f"""WITH {_POSTS}, {_TAGS}
SELECT p.message_id, p.text FROM posts p
WHERE NOT p.corrupt AND p.text IS NOT NULL
  AND ((SELECT count(*) FROM live_tags) = 0
       OR EXISTS (SELECT 1 FROM live_tags t WHERE {_MENTION}))"""

INGEST_TRACKED_FEED_SQL = f"""WITH {_POSTS}, {_TAGS}
SELECT p.message_id, p.value FROM posts p
WHERE NOT p.corrupt AND p.lang = 'en' AND p.text IS NOT NULL
  AND ((SELECT count(*) FROM live_tags) = 0
       OR EXISTS (SELECT 1 FROM live_tags t WHERE {_MENTION}))"""

ARCHIVE_FIELD_LOOKUP_SQL = f"""WITH {_POSTS}
SELECT message_id,
  CASE WHEN NOT corrupt AND json_type(value, '$.user.screen_name') = 'VARCHAR'
       THEN json_extract_string(value, '$.user.screen_name') END AS field
FROM posts"""

INGEST_VOLUME_SQL = f"""WITH {_POSTS}
SELECT CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS total_bytes,
  CAST(round(CAST(coalesce(sum(octet_length(encode(value))), 0) AS DECIMAL(38,0)) / 1048576, 2) AS DOUBLE) AS mib
FROM posts"""

TOP_LOCATIONS_SQL = f"""WITH {_POSTS}
SELECT location, count(*) AS count FROM posts WHERE location IS NOT NULL AND location <> ''
GROUP BY location ORDER BY count DESC, location LIMIT 15"""

TOP_AUTHORS_SQL = f"""WITH {_POSTS}
SELECT screen_name, count(*) AS count FROM posts WHERE screen_name IS NOT NULL AND screen_name <> ''
GROUP BY screen_name ORDER BY count DESC, screen_name LIMIT 15"""

DISTINCT_POST_COUNT_SQL = f"""WITH {_POSTS}
SELECT count(*) AS messages, count(id_str) AS post_messages, count(DISTINCT id_str) AS distinct_posts FROM posts"""

LANGUAGE_MIX_SQL = f"""WITH {_POSTS}
SELECT lang, count(*) AS posts FROM posts WHERE NOT corrupt AND id_str IS NOT NULL GROUP BY lang"""

LOAD_WORD_LIST_SQL = "SELECT line_no, entry FROM lexicon"

LOAD_WORD_LIST_CLEAN_SQL = """SELECT DISTINCT regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS entry
FROM lexicon WHERE regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''"""

READ_WORD_TOTALS_SQL = """SELECT word, CAST(sum(coalesce(frequency, 0)) AS BIGINT) AS frequency FROM seen_words GROUP BY word"""

MERGE_WORD_COUNTS_SQL = f"""WITH {_TOKENS},
batch AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
stored AS (SELECT word, sum(coalesce(frequency, 0)) AS f FROM seen_words GROUP BY word)
SELECT b.word, CAST(b.n + coalesce(s.f, 0) AS BIGINT) AS frequency FROM batch b LEFT JOIN stored s ON b.word = s.word"""

UNKNOWN_WORDS_SQL = f"""WITH {_UNKNOWN}
SELECT message_id, word FROM unknown"""

VOCABULARY_SIZE_SQL = f"""WITH {_UNKNOWN}
SELECT (SELECT count(DISTINCT word) FROM tokens) AS distinct_words,
       (SELECT count(DISTINCT word) FROM normalized) AS distinct_normalized,
       (SELECT count(DISTINCT word) FROM unknown) AS distinct_unknown"""

TOP_UNKNOWN_WORDS_SQL = f"""WITH {_UNKNOWN}
SELECT word, count(*) AS count FROM unknown GROUP BY word ORDER BY count DESC, word LIMIT 10"""

UNKNOWN_WORD_RATE_SQL = f"""WITH {_UNKNOWN},
t AS (SELECT lang, count(*) AS tokens FROM normalized GROUP BY lang),
u AS (SELECT lang, count(*) AS unknown FROM unknown GROUP BY lang)
SELECT t.lang, t.tokens, coalesce(u.unknown, 0) AS unknown, coalesce(u.unknown, 0) / t.tokens AS rate
FROM t LEFT JOIN u ON t.lang IS NOT DISTINCT FROM u.lang"""

ONE_EDIT_PAIRS_SQL = f"""WITH {_TOKENS},
nw AS (SELECT DISTINCT word FROM normalized),
pairs AS ({_near("nw", "word", "dictionary", "entry")})
SELECT word, line_no, entry, distance FROM pairs"""

SPELLING_CORRECTIONS_SQL = f"""WITH {_CORRECTIONS}
SELECT message_id, original, correction, distance FROM corrections"""

MISSPELLING_COUNT_SQL = f"""WITH {_CORRECTIONS}
SELECT count(*) AS total FROM corrections"""

TOP_MISSPELLINGS_SQL = f"""WITH {_CORRECTIONS}
SELECT original, count(*) AS count FROM corrections WHERE length(original) > 3
GROUP BY original ORDER BY count DESC, original LIMIT 10"""

_TOP_MISSPELLINGS = """top AS (
  SELECT original, count(*) AS count FROM corrections WHERE length(original) > 3
  GROUP BY original ORDER BY count DESC, original LIMIT 10
)"""

TOP_MISSPELLING_CORRECTIONS_SQL = f"""WITH {_CORRECTIONS}, {_TOP_MISSPELLINGS}
SELECT c.original, list_sort(list(DISTINCT c.correction)) AS corrections
FROM corrections c JOIN top t ON c.original = t.original GROUP BY c.original"""

CORRECTION_SETS_SQL = TOP_MISSPELLING_CORRECTIONS_SQL

_SUGGEST = """distinct_pairs AS (SELECT DISTINCT original, correction FROM corrections),
ranked AS (
  SELECT original, correction,
    row_number() OVER (PARTITION BY original ORDER BY length(correction), correction) AS r
  FROM distinct_pairs
),
suggest AS (
  SELECT original, string_agg(correction, ', ' ORDER BY r) AS suggestions FROM ranked WHERE r <= 5 GROUP BY original
)"""

SHORTEST_SUGGESTIONS_SQL = f"""WITH {_CORRECTIONS}, {_SUGGEST}
SELECT original, suggestions FROM suggest"""

SPELLING_PANEL_SQL = f"""WITH {_CORRECTIONS}, {_TOP_MISSPELLINGS}, {_SUGGEST}
SELECT t.original, t.count, s.suggestions FROM top t JOIN suggest s ON t.original = s.original"""

CORRECTION_AMBIGUITY_SQL = f"""WITH {_UNKNOWN},
uw AS (SELECT word, count(*) AS occurrences FROM unknown GROUP BY word),
de AS (SELECT DISTINCT entry FROM dictionary),
pairs AS ({_near("uw", "word", "de", "entry")})
SELECT uw.word, uw.occurrences,
  (SELECT count(*) FROM pairs p WHERE p.word = uw.word AND p.distance = 1) AS candidates
FROM uw"""

LEXICON_HITS_SQL = f"""WITH {_HITS}
SELECT message_id, word, term, distance FROM hits"""

OFFENSIVE_COUNT_SQL = f"""WITH {_HITS}
SELECT count(*) AS total FROM hits"""

TOP_OFFENSIVE_TERMS_SQL = f"""WITH {_HITS}
SELECT term, count(*) AS count FROM hits WHERE length(term) > 2
GROUP BY term ORDER BY count DESC, term LIMIT 10"""

TOP_OFFENSIVE_WORDS_SQL = f"""WITH {_HITS}
SELECT word, count(*) AS count FROM hits WHERE length(word) > 2
GROUP BY word ORDER BY count DESC, word LIMIT 10"""

ORDER_MATCHES_SQL = f"""WITH {_HITS}
SELECT message_id, word, term, distance FROM hits ORDER BY distance, word, term, message_id"""

FLAGGED_POSTS_SQL = f"""WITH {_HITS}
SELECT message_id, count(*) AS hits, list_sort(list(DISTINCT term)) AS terms, bool_or(distance = 0) AS exact
FROM hits GROUP BY message_id"""

LEXICON_HITS_BY_LOCATION_SQL = f"""WITH {_HITS}
SELECT location, count(*) AS hits, count(DISTINCT message_id) AS posts
FROM hits WHERE location IS NOT NULL AND location <> '' GROUP BY location"""

LEXICON_HITS_CLEAN_SQL = f"""WITH {_TOKENS},
clean AS (
  SELECT DISTINCT regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS term FROM lexicon
),
lex AS (SELECT term FROM clean WHERE term <> ''),
hits AS ({_near("normalized", "word", "lex", "term")})
SELECT message_id, word, term, distance FROM hits"""

DASHBOARD_TOTALS_SQL = f"""WITH {_CORRECTIONS},
lex AS (SELECT entry AS term FROM lexicon),
hits AS ({_near("normalized", "word", "lex", "term")})
SELECT (SELECT count(*) FROM m) AS posts,
       (SELECT count(*) FROM tokens) AS words,
       (SELECT count(*) FROM hits) AS offensive,
       (SELECT count(*) FROM corrections) AS misspelled"""

NEW_WORDS_BY_ARRIVAL_HOUR_SQL = f"""WITH {_TOKENS},
first AS (SELECT word, min(received_at) AS first FROM tokens GROUP BY word)
SELECT date_trunc('hour', first) AS hour, count(*) AS new_words FROM first GROUP BY 1"""

TAG_WORD_COUNTS_SQL = f"""WITH {_TOKENS}, {_TAGS},
tagged AS (
  SELECT DISTINCT p.message_id, t.tag FROM posts p JOIN live_tags t ON {_MENTION}
  WHERE NOT p.corrupt AND p.text IS NOT NULL
),
counts AS (
  SELECT g.tag, k.word, count(*) AS frequency FROM tagged g JOIN tokens k ON g.message_id = k.message_id
  WHERE length(k.word) > 3 GROUP BY g.tag, k.word
),
ranked AS (
  SELECT tag, word, frequency, row_number() OVER (PARTITION BY tag ORDER BY frequency DESC, word) AS r FROM counts
)
SELECT tag, word, frequency FROM ranked WHERE r <= 10"""

TRACKED_VOLUME_SQL = f"""WITH {_POSTS}, {_TAGS},
kept AS (
  SELECT p.value FROM posts p
  WHERE NOT p.corrupt AND p.lang = 'en' AND p.text IS NOT NULL
    AND ((SELECT count(*) FROM live_tags) = 0
         OR EXISTS (SELECT 1 FROM live_tags t WHERE {_MENTION}))
)
SELECT CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS total_bytes,
  CAST(round(CAST(coalesce(sum(octet_length(encode(value))), 0) AS DECIMAL(38,0)) / 1048576, 2) AS DOUBLE) AS mib
FROM kept"""

TWO_EDIT_CORRECTIONS_SQL = f"""WITH {_UNKNOWN},
uw AS (SELECT DISTINCT word FROM unknown),
pairs AS ({_near("uw", "word", "dictionary", "entry", 2)})
SELECT word, line_no, entry AS correction, distance FROM pairs WHERE distance >= 1"""

TOP_HASHTAGS_SQL = f"""WITH {_POSTS},
tagged AS (
  SELECT message_id, lower(unnest(json_extract_string(value, '$.entities.hashtags[*].text'))) AS hashtag
  FROM posts WHERE NOT corrupt
)
SELECT hashtag, count(DISTINCT message_id) AS count FROM tagged WHERE hashtag IS NOT NULL AND hashtag <> ''
GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 15"""

LATE_POSTS_SQL = f"""WITH {_POSTS},
timed AS (
  SELECT date_trunc('hour', received_at) AS hour,
    (epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(coalesce(
        try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y'),
        try_strptime(created_at || ' +0000', '%Y-%m-%d %H:%M:%S %z')))) / 3.6e9 AS delay_hours
  FROM posts WHERE NOT corrupt
)
SELECT hour, count(*) AS posts, count(*) FILTER (WHERE delay_hours > 1) AS late, max(delay_hours) AS max_delay_hours
FROM timed WHERE delay_hours IS NOT NULL GROUP BY hour"""

TAG_TREND_SQL = f"""WITH {_POSTS}, {_TAGS}
SELECT t.tag, date_trunc('hour', p.received_at) AS hour, count(DISTINCT p.message_id) AS posts
FROM posts p JOIN live_tags t ON {_MENTION}
WHERE NOT p.corrupt AND p.text IS NOT NULL GROUP BY ALL"""

HOT_AUTHOR_SHARE_SQL = f"""WITH {_POSTS},
hours AS (SELECT date_trunc('hour', received_at) AS hour, count(*) AS messages FROM posts GROUP BY 1),
authors AS (
  SELECT date_trunc('hour', received_at) AS hour, screen_name, count(*) AS n FROM posts
  WHERE screen_name <> '' GROUP BY ALL
),
busiest AS (SELECT * FROM authors QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, screen_name) = 1)
SELECT h.hour, b.screen_name, coalesce(b.n, 0) AS author_messages, h.messages, coalesce(b.n, 0) / h.messages AS share
FROM hours h LEFT JOIN busiest b ON h.hour IS NOT DISTINCT FROM b.hour"""

TRENDING_WORDS_SQL = f"""WITH {_TOKENS},
hourly AS (SELECT date_trunc('hour', received_at) AS hour, word, count(*) AS n FROM tokens GROUP BY ALL),
totals AS (SELECT hour, sum(n) AS n FROM hourly GROUP BY hour),
days AS (
  SELECT h.hour, any_value(h.n) AS n, sum(d.n) AS day_n FROM totals h
  JOIN totals d ON d.hour < h.hour AND d.hour >= h.hour - INTERVAL 24 HOURS GROUP BY h.hour
),
counted AS (
  SELECT h.hour, h.word, any_value(h.n) AS n, coalesce(sum(d.n), 0) AS day_n FROM hourly h
  LEFT JOIN hourly d ON d.word = h.word AND d.hour < h.hour AND d.hour >= h.hour - INTERVAL 24 HOURS
  WHERE length(h.word) > 3 GROUP BY h.hour, h.word
),
rises AS (SELECT c.*, c.n * t.day_n - c.day_n * t.n AS exact, c.n / t.n - c.day_n / t.day_n AS rise FROM counted c JOIN days t USING (hour))
SELECT hour, word, n AS count, CAST(day_n AS BIGINT) AS day_count, rise FROM rises WHERE exact > 0
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY exact DESC, word) <= 10"""

CORRECT_POSTS_SQL = f"""WITH {_POSTS},
pieces AS (SELECT message_id, string_split(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '{_DROP}', '', 'g'), ' ') AS p
  FROM posts WHERE text IS NOT NULL),
placed AS (SELECT message_id, unnest(p) AS word, generate_subscripts(p, 1) AS place FROM pieces),
norm AS (SELECT message_id, place,
    strip_accents(replace(replace(lower(regexp_replace(regexp_replace(word, '{_EMOJI}', '', 'g'),
      '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), 'ł', 'l'), 'Ł', 'L')) AS word FROM placed),
words AS (SELECT * FROM norm WHERE regexp_full_match(word, '[ -~]+')),
uses AS (SELECT word, count(*) AS n FROM words GROUP BY word),
entries AS (SELECT DISTINCT regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS entry FROM dictionary),
unknown AS (SELECT word, n AS own FROM uses ANTI JOIN entries ON entry = word),
candidates AS (SELECT entry, n FROM entries JOIN uses ON entry = word WHERE entry <> ''),
near AS ({_near("unknown", "word", "candidates", "entry")}),
chosen AS (SELECT word, first(entry ORDER BY n DESC, length(entry), entry) AS correction FROM near WHERE distance = 1 AND n > own GROUP BY word)
SELECT message_id, string_agg(coalesce(correction, w.word), ' ' ORDER BY place) AS corrected, count(correction) AS changes
FROM words w LEFT JOIN chosen c ON w.word = c.word GROUP BY message_id"""

RELATED_WORDS_SQL = f"""WITH {_TOKENS},
w AS (SELECT DISTINCT message_id, word FROM tokens WHERE length(word) > 3),
total AS (SELECT count(DISTINCT message_id)::DOUBLE AS t FROM w),
n AS (SELECT word, count(*)::DOUBLE AS n FROM w GROUP BY word HAVING count(*) >= 5),
k AS (SELECT w.* FROM w SEMI JOIN n USING (word)),
pairs AS (SELECT a.word, b.word AS related, count(*) AS shared FROM k a JOIN k b ON a.message_id = b.message_id AND a.word <> b.word
  GROUP BY ALL HAVING count(*) >= 5),
cells AS (SELECT p.word, related, shared, t, a.n AS a, b.n AS b FROM pairs p JOIN n a ON a.word = p.word JOIN n b ON b.word = related, total
  WHERE shared * t > a.n * b.n),
scored AS (SELECT word, related, shared, round(2 * (shared * ln(shared * t / (a * b))
    + CASE WHEN a > shared THEN (a - shared) * ln((a - shared) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > shared THEN (b - shared) * ln((b - shared) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + shared > 0 THEN (t - a - b + shared) * ln((t - a - b + shared) * t / ((t - a) * (t - b))) ELSE 0 END), 4) AS score FROM cells)
SELECT word, related, shared, score FROM scored QUALIFY row_number() OVER (PARTITION BY word ORDER BY score DESC, related) <= 10"""

SEARCH_POSTS_SQL = f"""WITH {_TOKENS},
asked AS (SELECT DISTINCT search, unnest(string_split(regexp_replace(lower(search), '{_DROP}', '', 'g'), ' ')) AS word
  FROM (VALUES ('StormWatch floodline'), ('gridfail, #HeatAlert AshCloud')) s(search)),
f AS (SELECT message_id, word, count(*) AS f FROM tokens GROUP BY ALL),
l AS (SELECT message_id, count(*) AS l FROM tokens GROUP BY ALL),
a AS (SELECT count(*) AS posts, avg(l) AS mean FROM l),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
scored AS (SELECT search, message_id, round(sum(ln(1 + (posts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
  FROM asked JOIN f USING (word) JOIN n USING (word) JOIN l USING (message_id), a GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, message_id) AS INT) AS rank, message_id, score
FROM scored QUALIFY rank <= 10"""
