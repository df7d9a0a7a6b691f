"""Reference SQL (DuckDB dialect) for the ingest and tweet-statistics queries.

Each constant states, over a view ``tweet_lines``, what one query returns,
written independently of the DataFrame code so tests can compare the two.
Instants are returned as TIMESTAMPTZ; local days and hours use the zone's
daylight-saving rules.
"""

from __future__ import annotations

# Lines with their JSON kind and the JSON type of each read key.
_LINES = r"""
WITH raw AS (
  SELECT file_name, line_no, landed_at, value, try_cast(value AS JSON) AS j FROM tweet_lines
), kinds AS (
  SELECT *,
    CASE WHEN regexp_full_match(value, '[ \t\n\r\x0b\x0c]*') THEN 'blank'
         WHEN NOT coalesce(json_valid(value), false) THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         ELSE 'object' END AS kind
  FROM raw
), typed AS (
  SELECT *,
    json_type(j, '$.id') AS t_id, json_type(j, '$.created_at') AS t_created,
    json_type(j, '$.user_id') AS t_user, json_type(j, '$.username') AS t_username,
    json_type(j, '$.name') AS t_name, json_type(j, '$.tweet') AS t_tweet,
    json_type(j, '$.hashtags') AS t_tags, json_type(j, '$.partei') AS t_party
  FROM kinds
), classified AS (
  SELECT *,
    CASE WHEN kind <> 'object' THEN kind
         WHEN coalesce(t_user, 'NULL') = 'NULL' THEN 'missing_user_id'
         WHEN NOT (
              (coalesce(t_id, 'NULL') = 'NULL' OR (t_id IN ('UBIGINT', 'BIGINT')
                   AND try_cast(json_extract_string(j, '$.id') AS BIGINT) IS NOT NULL))
          AND (t_user IN ('UBIGINT', 'BIGINT') AND try_cast(json_extract_string(j, '$.user_id') AS BIGINT) IS NOT NULL)
          AND coalesce(t_created, 'NULL') IN ('NULL', 'VARCHAR')
          AND coalesce(t_username, 'NULL') IN ('NULL', 'VARCHAR')
          AND coalesce(t_name, 'NULL') IN ('NULL', 'VARCHAR')
          AND coalesce(t_tweet, 'NULL') IN ('NULL', 'VARCHAR')
          AND coalesce(t_party, 'NULL') IN ('NULL', 'VARCHAR')
          AND (coalesce(t_tags, 'NULL') = 'NULL' OR (t_tags = 'ARRAY' AND coalesce(list_bool_and(
                   list_transform(json_extract(j, '$.hashtags[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
         ) THEN 'bad_type'
    END AS reason
  FROM typed
)
"""

# The fixed-offset rule applied to a column ``raw`` of created_at strings.
_INSTANT = r"""
CASE WHEN length({raw}) >= 20 AND substr({raw}, 20, 1) = ' '
      AND strftime(try_strptime(substr({raw}, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = substr({raw}, 1, 19)
     THEN timezone('UTC', try_strptime(substr({raw}, 1, 19), '%Y-%m-%d %H:%M:%S')
          - CASE WHEN substr({raw}, 21) = 'CET' THEN INTERVAL 1 HOUR ELSE INTERVAL 2 HOUR END)
END
"""

_TWEETS = _LINES + r""", tweets AS (
  SELECT file_name, line_no, landed_at,
    coalesce(try_cast(json_extract_string(j, '$.id') AS BIGINT), 123) AS tweet_id,
    """ + _INSTANT.format(raw="coalesce(json_extract_string(j, '$.created_at'), '2021-05-10 08:02:33 CEST')") + r""" AS created_at,
    CAST(json_extract_string(j, '$.user_id') AS BIGINT) AS user_id,
    coalesce(json_extract_string(j, '$.username'), 'USERNAME') AS user_name,
    coalesce(json_extract_string(j, '$.name'), 'NAME') AS name,
    coalesce(json_extract_string(j, '$.tweet'), 'TEXT') AS text,
    coalesce(from_json(json_extract(j, '$.hashtags'), '["VARCHAR"]'), ['HASHTAG']) AS hashtags,
    coalesce(json_extract_string(j, '$.partei'), 'PARTEI') AS party,
    coalesce(t_id, 'NULL') <> 'NULL' AS id_present, j
  FROM classified WHERE reason IS NULL
), timed AS (
  SELECT *, strftime(timezone('Europe/Berlin', created_at), '%Y-%m-%d') AS local_day,
         CAST(hour(timezone('Europe/Berlin', created_at)) AS INTEGER) AS local_hour
  FROM tweets WHERE created_at IS NOT NULL
), tags AS (
  SELECT party, tag FROM (SELECT party, unnest(hashtags) AS tag FROM tweets) WHERE tag IS NOT NULL
), timed_tags AS (
  SELECT party, local_day, tag FROM (SELECT party, local_day, unnest(hashtags) AS tag FROM timed) WHERE tag IS NOT NULL
)
"""

_TWEET_COLUMNS = "file_name, line_no, tweet_id, created_at, user_id, user_name, name, text, hashtags, party"

READ_TWEET_LINES_SQL = "SELECT file_name, line_no, value FROM tweet_lines"

PARSED_TWEETS_SQL = _TWEETS + f"SELECT {_TWEET_COLUMNS} FROM tweets"

TWEET_REJECTS_SQL = _LINES + "SELECT file_name, line_no, reason, value FROM classified WHERE reason IS NOT NULL"

TWEET_REJECT_SUMMARY_SQL = _LINES + r"""
SELECT strftime(timezone('UTC', landed_at), '%Y-%m-%d') AS landed_day, reason, count(*) AS n
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
"""

NORMALIZED_TIMESTAMPS_SQL = _LINES + r"""
SELECT file_name, line_no, json_extract_string(j, '$.created_at') AS raw,
       """ + _INSTANT.format(raw="json_extract_string(j, '$.created_at')") + r""" AS created_at
FROM typed WHERE kind = 'object' AND t_created = 'VARCHAR'
"""

DECODED_JSON_LINES_SQL = _LINES + r"""
SELECT file_name, line_no, kind = 'object' AS is_object,
       CASE WHEN kind = 'object' THEN CAST(len(list_distinct(json_keys(j))) AS INTEGER) END AS n_keys,
       CASE WHEN kind = 'object' THEN list_sort(list_distinct(json_keys(j))) END AS keys
FROM kinds
"""

DUPLICATE_TWEET_LINES_SQL = r"""
SELECT value, count(*) AS n, min({'f': file_name, 'l': line_no}).f AS first_file,
       min({'f': file_name, 'l': line_no}).l AS first_line
FROM tweet_lines WHERE NOT regexp_full_match(value, '[ \t\n\r\x0b\x0c]*')
GROUP BY value HAVING count(*) >= 2
"""

TWEET_LOCAL_TIME_SQL = _TWEETS + r"""
SELECT file_name, line_no, strftime(timezone('Europe/Berlin', created_at), '%Y-%m-%d') AS local_day,
       CAST(hour(timezone('Europe/Berlin', created_at)) AS INTEGER) AS local_hour
FROM tweets
"""

TOP_USERS_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_name) AS INTEGER) AS pos, user_name, n
FROM (SELECT user_name, count(*) AS n FROM tweets GROUP BY user_name)
ORDER BY n DESC, user_name LIMIT 10
"""

TOP_USERS_BY_ID_COUNT_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_name) AS INTEGER) AS pos, user_name, n
FROM (SELECT user_name, count(tweet_id) AS n FROM tweets GROUP BY user_name)
ORDER BY n DESC, user_name LIMIT 10
"""

PARTY_NAMES_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY party) AS INTEGER) AS pos, party FROM (SELECT DISTINCT party FROM tweets)
"""

PARTY_MEMBER_NAMES_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS pos, name
FROM (SELECT DISTINCT name FROM tweets WHERE party = 'Mitte')
"""

TWEETS_PER_PARTY_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, party) AS INTEGER) AS pos, party, n
FROM (SELECT party, count(*) AS n FROM tweets GROUP BY party)
"""

TWEETS_PER_PARTY_BY_NAME_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY party) AS INTEGER) AS pos, party, n
FROM (SELECT party, count(tweet_id) AS n FROM tweets GROUP BY party)
"""

MEMBERS_PER_PARTY_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY party) AS INTEGER) AS pos, party, members
FROM (SELECT party, count(DISTINCT user_id) AS members FROM tweets GROUP BY party)
"""

AVG_TWEETS_PER_MEMBER_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY avg DESC, party) AS INTEGER) AS pos, party, avg
FROM (SELECT party, count(*) / count(DISTINCT user_id) AS avg FROM tweets GROUP BY party)
"""

PARTY_SHARE_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY pct DESC, party DESC) AS INTEGER) AS pos, party, pct
FROM (SELECT party, CAST(round(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM tweets) * 100) AS BIGINT) AS pct
      FROM tweets GROUP BY party)
"""

TOP_HASHTAGS_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag DESC) AS INTEGER) AS pos, tag, n
FROM (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
ORDER BY n DESC, tag DESC LIMIT 10
"""

TOP_HASHTAGS_PER_PARTY_SQL = _TWEETS + """
, counted AS (
  SELECT party, tag, count(*) AS n, row_number() OVER (PARTITION BY party ORDER BY count(*) DESC, tag) AS r
  FROM tags GROUP BY party, tag
), parties AS (SELECT DISTINCT party FROM tweets)
SELECT CAST(row_number() OVER (ORDER BY p.party) AS INTEGER) AS pos, p.party,
       coalesce((SELECT list({'tag': c.tag, 'n': c.n} ORDER BY c.r) FROM counted c WHERE c.party = p.party AND c.r <= 5),
                []) AS top
FROM parties p
"""

HASHTAG_TOP_DAYS_SQL = _TWEETS + """
, top_tag AS (SELECT tag FROM tags GROUP BY tag ORDER BY count(*) DESC, tag DESC LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, local_day) AS INTEGER) AS pos, local_day, n
FROM (SELECT local_day, count(*) AS n FROM timed_tags WHERE tag = (SELECT tag FROM top_tag) GROUP BY local_day)
ORDER BY n DESC, local_day LIMIT 10
"""

BUSIEST_DAYS_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, local_day) AS INTEGER) AS pos, local_day, n
FROM (SELECT local_day, count(*) AS n FROM timed GROUP BY local_day)
ORDER BY n DESC, local_day LIMIT 10
"""

PEAK_HOUR_PER_PARTY_SQL = _TWEETS + """
SELECT CAST(row_number() OVER (ORDER BY party) AS INTEGER) AS pos, party, hour
FROM (SELECT party, arg_max(local_hour, n * 100 - local_hour) AS hour
      FROM (SELECT party, local_hour, count(*) AS n FROM timed GROUP BY ALL) GROUP BY party)
"""

DAILY_PARTY_ACTIVITY_SQL = _TWEETS + """
SELECT local_day, party, count(*) AS n, count(DISTINCT user_id) AS members FROM timed GROUP BY ALL
"""

HOURLY_PARTY_PROFILE_SQL = _TWEETS + """
SELECT party, local_hour AS hour, count(*) AS n FROM timed GROUP BY ALL
"""

HASHTAG_DAILY_TREND_SQL = _TWEETS + """
SELECT tag, local_day, count(*) AS n FROM timed_tags GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY_SQL = _TWEETS + """
SELECT user_id, count(*) AS n, list_sort(list_distinct(list(user_name))) AS handles,
       list_sort(list_distinct(list(name))) AS names, list_sort(list_distinct(list(party))) AS parties,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM tweets GROUP BY user_id
"""

RENAMED_USERS_SQL = _TWEETS + """
SELECT user_id, list_sort(list_distinct(list(name))) AS names FROM tweets GROUP BY user_id
HAVING count(DISTINCT name) >= 2
"""

PARTY_SWITCHERS_SQL = _TWEETS + """
SELECT user_id, list_sort(list_distinct(list(party))) AS parties FROM tweets GROUP BY user_id
HAVING count(DISTINCT party) >= 2
"""

PARTY_MEMBER_DIRECTORY_SQL = _TWEETS + """
SELECT party, list_sort(list_distinct(list(name))) AS names, count(DISTINCT name) AS n_names,
       count(DISTINCT user_id) AS members
FROM tweets GROUP BY party
"""

TOP_USERS_PER_PARTY_SQL = _TWEETS + """
SELECT party, CAST(pos AS INTEGER) AS pos, user_name, n FROM (
  SELECT party, user_name, count(*) AS n,
         row_number() OVER (PARTITION BY party ORDER BY count(*) DESC, user_name) AS pos
  FROM tweets GROUP BY party, user_name) WHERE pos <= 3
"""

PARTY_COUNTS_SQL = _TWEETS + "SELECT party, count(*) AS n FROM tweets GROUP BY party"

DAILY_COUNTS_SQL = _TWEETS + "SELECT local_day, count(*) AS n FROM timed GROUP BY local_day"

HASHTAG_COUNTS_SQL = _TWEETS + "SELECT tag, count(*) AS n FROM tags GROUP BY tag"

MEMBER_COUNTS_SQL = _TWEETS + "SELECT party, count(DISTINCT user_id) AS members FROM tweets GROUP BY party"

NEWEST_TWEET_VERSIONS_SQL = _TWEETS + """
SELECT tweet_id, created_at, user_id, user_name, name, text, hashtags, party,
       CASE WHEN json_type(j, '$.replies_count') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.replies_count') AS BIGINT) END AS replies_count,
       CASE WHEN json_type(j, '$.retweets_count') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.retweets_count') AS BIGINT) END AS retweets_count,
       CASE WHEN json_type(j, '$.likes_count') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.likes_count') AS BIGINT) END AS likes_count,
       landed_at
FROM tweets WHERE id_present
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
"""

LANDING_DELAYS_SQL = _TWEETS + r"""
SELECT strftime(timezone('UTC', landed_at), '%Y-%m-%d') AS landed_day, count(*) AS n,
       count(created_at) AS timed,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(created_at) > 24 * 3600000000) AS late,
       max((epoch_us(landed_at) - epoch_us(created_at)) / 3600000000.0) AS max_delay_hours
FROM tweets GROUP BY ALL
"""

TWEETS_OWN_DEFAULTS_SQL = _TWEETS + r"""
SELECT file_name, line_no, tweet_id, coalesce(""" + _INSTANT.format(
    raw="coalesce(json_extract_string(j, '$.created_at'), 'n/a')") + r""", landed_at) AS created_at,
       user_id, user_name, name, text, coalesce(from_json(json_extract(j, '$.hashtags'), '["VARCHAR"]'), []) AS hashtags,
       coalesce(json_extract_string(j, '$.partei'), 'unbekannt') AS party
FROM tweets
"""

TWEETS_OF_SOUND_FILES_SQL = _TWEETS + f"""
SELECT {_TWEET_COLUMNS} FROM tweets
WHERE file_name NOT IN (SELECT file_name FROM classified WHERE reason IS NOT NULL)
"""

REFUSED_FILES_SQL = _LINES + """
SELECT file_name, count(*) AS n_lines, min(line_no) FILTER (WHERE reason IS NOT NULL) AS line_no,
       arg_min(reason, line_no) FILTER (WHERE reason IS NOT NULL) AS reason
FROM classified GROUP BY file_name HAVING count(reason) > 0
"""

_COUNTERS = ", ".join(f"""CASE WHEN json_type(j, '$.{c}') IN ('UBIGINT', 'BIGINT')
  THEN try_cast(json_extract_string(j, '$.{c}') AS BIGINT) END AS {c}""" for c in ("replies_count", "retweets_count", "likes_count"))

TWEET_HISTORY_SQL = _TWEETS + f"""
, seen AS (
  SELECT DISTINCT tweet_id, created_at, user_id, user_name, name, text, hashtags, party, {_COUNTERS}, landed_at, file_name, line_no
  FROM tweets WHERE id_present
), valued AS (
  SELECT *, row(created_at, user_id, user_name, name, text, hashtags, party, replies_count, retweets_count, likes_count) AS v FROM seen
), starts AS (
  SELECT * FROM valued WINDOW w AS (PARTITION BY tweet_id ORDER BY landed_at, file_name, line_no)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT tweet_id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       created_at, user_id, user_name, name, text, hashtags, party, replies_count, retweets_count, likes_count
FROM starts WINDOW w AS (PARTITION BY tweet_id ORDER BY landed_at, file_name, line_no)
"""

PARTY_SCOREBOARD_SQL = "WITH newest AS (" + NEWEST_TWEET_VERSIONS_SQL + r"""), spelled AS (
  SELECT *, trim(party, E' \t\n\r\x0b\x0c') AS spelling FROM newest
), names AS (
  SELECT lower(spelling) AS key, spelling FROM (SELECT spelling, count(*) AS n FROM spelled GROUP BY spelling)
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1
)
SELECT n.spelling AS party, count(*) AS tweets, count(DISTINCT user_id) AS members,
       count(*) / count(DISTINCT user_id) AS tweets_per_member, count(*) / (SELECT count(*) FROM newest) AS share,
       CAST(coalesce(sum(replies_count), 0) AS BIGINT) AS replies, CAST(coalesce(sum(retweets_count), 0) AS BIGINT) AS retweets,
       CAST(coalesce(sum(likes_count), 0) AS BIGINT) AS likes
FROM spelled s JOIN names n ON n.key = lower(s.spelling) GROUP BY n.spelling
"""

TRENDING_HASHTAGS_SQL = _TWEETS + """
, daily AS (SELECT local_day, tag, count(*) AS n FROM timed_tags GROUP BY ALL
), weekly AS (
  SELECT a.local_day, a.tag, a.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS previous
  FROM daily a LEFT JOIN daily b ON a.tag = b.tag AND CAST(a.local_day AS DATE) - CAST(b.local_day AS DATE) BETWEEN 1 AND 7
  GROUP BY ALL
)
SELECT local_day, CAST(row_number() OVER (PARTITION BY local_day ORDER BY 7 * n - previous DESC, tag) AS INTEGER) AS pos,
       tag, n, previous
FROM weekly WHERE 7 * n > previous QUALIFY pos <= 5
"""

_NEWEST = _TWEETS + f"""
, newest AS (
  SELECT * REPLACE (trim(party, E' \\t\\n\\r\\x0b\\x0c') AS party), party AS exact_party, {_COUNTERS} FROM tweets WHERE id_present
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
), names AS (
  SELECT lower(party) AS key, party AS name FROM (SELECT party, count(*) AS n FROM newest GROUP BY party)
  QUALIFY row_number() OVER (PARTITION BY lower(party) ORDER BY n DESC, party) = 1
), mentions AS (
  SELECT DISTINCT tweet_id, mentioned, created_at, exact_party AS party FROM (
    SELECT *, unnest(list_transform(list_filter(
      CASE WHEN json_type(j, '$.mentions') = 'ARRAY' THEN json_extract(j, '$.mentions[*]') END,
      lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$'))) AS mentioned
    FROM newest WHERE created_at IS NOT NULL)
), resolved AS (
  SELECT m.tweet_id, m.mentioned, m.created_at, m.party, f.name AS mentioned_name, f.exact_party AS mentioned_party,
         f.created_at AS seen_at
  FROM mentions m LEFT JOIN newest f ON f.user_name = m.mentioned AND f.created_at < m.created_at
  QUALIFY row_number() OVER (PARTITION BY m.tweet_id, m.mentioned ORDER BY f.created_at DESC NULLS LAST, f.tweet_id DESC) = 1
)
"""

RESOLVED_MENTIONS_SQL = _NEWEST + "SELECT * FROM resolved"

PARTY_DIALOGUE_SQL = _NEWEST + r"""
, named AS (
  SELECT a.name AS party, b.name AS mentioned_party, mentioned
  FROM resolved r JOIN names a ON a.key = lower(trim(r.party, E' \t\n\r\x0b\x0c'))
  LEFT JOIN names b ON b.key = lower(trim(r.mentioned_party, E' \t\n\r\x0b\x0c'))
)
SELECT party, mentioned_party, count(*) AS mentions, count(DISTINCT mentioned) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY party) AS share
FROM named GROUP BY party, mentioned_party
"""

HASHTAG_STORMS_SQL = _NEWEST + """
, uses AS (
  SELECT tag, user_id, created_at FROM (
    SELECT user_id, created_at, unnest(list_distinct(hashtags)) AS tag FROM newest WHERE created_at IS NOT NULL)
), windows AS (
  SELECT s.tag, s.created_at AS started_at, count(DISTINCT u.user_id) AS accounts, count(*) AS tweets
  FROM (SELECT DISTINCT tag, created_at FROM uses) s
  JOIN uses u ON u.tag = s.tag AND u.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY tag ORDER BY accounts DESC, started_at) = 1
"""

TYPICAL_ENGAGEMENT_SQL = _NEWEST + """
SELECT n.name AS party, count(*) AS tweets, median(replies_count) AS replies, median(retweets_count) AS retweets,
       median(likes_count) AS likes
FROM newest t JOIN names n ON n.key = lower(t.party) GROUP BY n.name
"""

LINES_PER_MONTH_SQL = r"""
SELECT strftime(timezone('UTC', landed_at), '%Y-%m') AS month,
       row_number() OVER (PARTITION BY strftime(timezone('UTC', landed_at), '%Y-%m') ORDER BY landed_at, file_name, line_no) AS line_no,
       value
FROM tweet_lines
"""

POSTING_SESSIONS_SQL = _TWEETS + """
, breaks AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 6 HOUR, true) AS b FROM timed
), numbered AS (
  SELECT *, sum(CAST(b AS INTEGER)) OVER (PARTITION BY user_id ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS session FROM breaks
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(DISTINCT tweet_id) AS tweets
FROM numbered GROUP BY user_id, session
"""

DAILY_PARTY_STATISTICS_SQL = _NEWEST + """
SELECT strftime(timezone('Europe/Berlin', created_at), '%Y-%m-%d') AS local_day, exact_party AS party, count(*) AS tweets,
       count(DISTINCT user_id) AS members, CAST(coalesce(sum(replies_count), 0) AS BIGINT) AS replies,
       CAST(coalesce(sum(retweets_count), 0) AS BIGINT) AS retweets, CAST(coalesce(sum(likes_count), 0) AS BIGINT) AS likes
FROM newest WHERE created_at IS NOT NULL GROUP BY ALL
"""

PARTY_WORDS_SQL = _NEWEST + r"""
, words AS (
  SELECT key, lower(unnest(regexp_extract_all(piece, '\p{L}+'))) AS word FROM (
    SELECT lower(party) AS key, unnest(regexp_split_to_array(text, '[\s\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{3000}]+')) AS piece
    FROM newest)
  WHERE NOT regexp_matches(piece, '^(@|#|https?://)')
), counts AS (SELECT key, word, count(*) AS a FROM words GROUP BY ALL
), whole AS (
  SELECT *, CAST(sum(a) OVER (PARTITION BY word) AS DOUBLE) - a AS b, CAST(sum(a) OVER (PARTITION BY key) AS DOUBLE) AS c,
         CAST(sum(a) OVER () AS DOUBLE) - sum(a) OVER (PARTITION BY key) AS d FROM counts
), scored AS (
  SELECT *, 2 * (a * ln(a / (c * ((a + b) / (c + d)))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * ((a + b) / (c + d)))) END) AS score
  FROM whole WHERE a * d > b * c
)
SELECT name AS party, CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, word) AS INTEGER) AS pos, word, a AS n, score
FROM scored JOIN names USING (key) QUALIFY pos <= 20
"""
