"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests as an independent check.

Each constant states in plain SQL what one job returns, over the input tables
registered as views under their own names. Regular expressions are RE2, whose
``\\s`` lacks the vertical tab, so the non-space class is spelled out.
"""

# The combined log grammar in RE2 syntax.
LOG_PATTERN_RE2 = (
    r'\A((?:\d{1,3}\.){3}\d{1,3})? ([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) (\[.+?\]) "(.*?)" (\d{3}) '
    r'([^ \t\n\v\f\r]+) "(.*?)" "(.*?)"\z'
)

_PARSED_LOGS = """
WITH m AS (
  SELECT *, coalesce(regexp_matches(value, '{p}'), false) AS matched FROM log_lines
), parsed AS (
  SELECT line_id, arrival_ts, source_file, value, matched,
    CASE WHEN matched THEN nullif(regexp_extract(value, '{p}', 1), '') END AS ip,
    CASE WHEN matched THEN regexp_extract(value, '{p}', 4) END AS time_raw,
    CASE WHEN matched THEN regexp_extract(value, '{p}', 5) END AS request,
    CASE WHEN matched THEN regexp_extract(value, '{p}', 6) END AS status,
    CASE WHEN matched THEN regexp_extract(value, '{p}', 7) END AS bytes,
    CASE WHEN matched THEN regexp_extract(value, '{p}', 8) END AS referer,
    CASE WHEN matched THEN regexp_extract(value, '{p}', 9) END AS agent
  FROM m
), timed AS (
  SELECT *,
    CASE WHEN strpos(inner_text, ' ') > 0
          AND regexp_full_match(split_part(inner_text, ' ', 1), '\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(split_part(inner_text, ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS ts
  FROM (SELECT *, substr(time_raw, 2, length(time_raw) - 2) AS inner_text FROM parsed)
), tokens AS (
  SELECT *,
    CASE WHEN request IS NULL THEN NULL
         WHEN length(request) > 0 AND length(rtrim(request, ' ')) = 0 THEN []::VARCHAR[]
         ELSE string_split(rtrim(request, ' '), ' ') END AS req_tokens
  FROM timed
)
""".replace("{p}", LOG_PATTERN_RE2.replace("'", "''"))

PARSE_ACCESS_LOGS_SQL = """
WITH m AS (SELECT *, coalesce(regexp_matches(value, '{p}'), false) AS matched FROM log_lines)
SELECT line_id, matched,
  CASE WHEN matched THEN nullif(regexp_extract(value, '{p}', 1), '') END AS ip,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 2) END AS client,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 3) END AS "user",
  CASE WHEN matched THEN regexp_extract(value, '{p}', 4) END AS time_raw,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 5) END AS request,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 6) END AS status,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 7) END AS bytes,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 8) END AS referer,
  CASE WHEN matched THEN regexp_extract(value, '{p}', 9) END AS agent
FROM m
""".replace("{p}", LOG_PATTERN_RE2.replace("'", "''"))

PARSE_LOG_TIMES_SQL = _PARSED_LOGS + "SELECT line_id, ts FROM timed"

VALID_LOG_EVENTS_SQL = _PARSED_LOGS + "SELECT line_id, status, ts FROM timed WHERE matched"

REQUEST_RECORDS_SQL = _PARSED_LOGS + """
SELECT line_id,
  CASE WHEN matched THEN coalesce(req_tokens[2], '[error]') ELSE 'error' END AS url,
  CASE WHEN matched THEN CAST(status AS INTEGER) ELSE 0 END AS status,
  CASE WHEN matched THEN agent ELSE 'error' END AS agent
FROM tokens
"""

REQUEST_URLS_SQL = _PARSED_LOGS + """
SELECT line_id, CASE WHEN matched AND len(req_tokens) = 3 THEN req_tokens[2] ELSE 'error!' END AS url
FROM tokens
"""

CLASSIFY_STATUS_SQL = _PARSED_LOGS + """
SELECT line_id,
  CASE WHEN code BETWEEN 200 AND 299 THEN 'Success' WHEN code BETWEEN 500 AND 599 THEN 'Failure'
       ELSE 'Other' END AS outcome
FROM (SELECT line_id, CASE WHEN matched THEN CAST(status AS INTEGER) ELSE 0 END AS code FROM parsed)
"""

URL_TOTALS_SQL = _PARSED_LOGS + """
SELECT url, CAST(count(*) AS BIGINT) AS total
FROM (SELECT CASE WHEN matched THEN coalesce(req_tokens[2], '[error]') ELSE 'error' END AS url FROM tokens)
GROUP BY url ORDER BY total DESC, url
"""

STATUS_MIX_BY_AGENT_SQL = _PARSED_LOGS + """
SELECT agent, CAST(count(*) AS BIGINT) AS requests,
  CAST(count_if(code BETWEEN 200 AND 299) AS BIGINT) AS success,
  CAST(count_if(code BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
  CAST(count_if(code BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
  count_if(code BETWEEN 200 AND 299) / count(*) AS success_share,
  count_if(code BETWEEN 400 AND 499) / count(*) AS client_error_share,
  count_if(code BETWEEN 500 AND 599) / count(*) AS server_error_share
FROM (SELECT agent, CAST(status AS INTEGER) AS code FROM parsed WHERE matched)
GROUP BY agent ORDER BY requests DESC, agent
"""

TOP_REFERERS_HOURLY_SQL = _PARSED_LOGS + """
SELECT window_start, CAST(rank AS INTEGER) AS rank, referer, total FROM (
  SELECT window_start, referer, total,
    row_number() OVER (PARTITION BY window_start ORDER BY total DESC, referer) AS rank
  FROM (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, referer, CAST(count(*) AS BIGINT) AS total
        FROM timed WHERE matched AND ts IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""


HOURLY_STATUS_COUNTS_SQL = _PARSED_LOGS + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       status, CAST(count(*) AS BIGINT) AS total
FROM timed WHERE matched AND ts IS NOT NULL
GROUP BY ALL ORDER BY window_start, status
"""

HOURLY_TRAFFIC_SQL = _PARSED_LOGS + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END), 0) AS BIGINT) AS bytes_total,
       CAST(count_if(NOT regexp_full_match(bytes, '[0-9]+')) AS BIGINT) AS unknown_bytes
FROM timed WHERE matched AND ts IS NOT NULL
GROUP BY ALL
"""

SLIDING_OUTCOME_COUNTS_SQL = _PARSED_LOGS + """
, labelled AS (
  SELECT CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS sec,
    CASE WHEN matched THEN CAST(status AS INTEGER) ELSE 0 END AS code FROM parsed
), ends AS (
  SELECT unnest(range(sec + 1, sec + 301)) AS e, code FROM labelled
)
SELECT to_timestamp(e - 300) AS window_start, to_timestamp(e) AS window_end,
  CAST(count_if(code BETWEEN 200 AND 299) AS BIGINT) AS successes,
  CAST(count_if(code BETWEEN 500 AND 599) AS BIGINT) AS failures,
  CAST(count_if(NOT (code BETWEEN 200 AND 299) AND NOT (code BETWEEN 500 AND 599)) AS BIGINT) AS others
FROM ends GROUP BY e
"""

_TOKENS = """
WITH t AS (
  SELECT file_name, line_no,
    CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), words AS (
  SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
)
"""

TOKENIZE_WORDS_SQL = _TOKENS + "SELECT file_name, line_no, pos, word FROM words"

TOKENIZE_LETTERS_SQL = _TOKENS + (
    "SELECT file_name, line_no, pos, regexp_replace(lower(word), '[^a-z]', '', 'g') AS word FROM words")

RAW_TOKEN_COUNTS_SQL = _TOKENS + (
    "SELECT word, CAST(count(*) AS BIGINT) AS total FROM words GROUP BY word ORDER BY total DESC, word")

WORD_COUNT_SQL = _TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT regexp_replace(lower(word), '[^a-z]', '', 'g') AS word FROM words)
GROUP BY word ORDER BY total DESC, word
"""

LINE_LENGTHS_SQL = """
SELECT file_name, line_no,
  CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS utf16_length,
  CAST(length(value) AS INTEGER) AS code_points
FROM text_lines
"""

FILE_TOTALS_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) AS BIGINT) AS n_chars
FROM text_lines GROUP BY file_name
"""

CELLS_TO_PROFILES_SQL = """
WITH cur AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM profile_cells
  WHERE family = 'f1'
  GROUP BY row_key, qualifier
)
SELECT row_key,
  max(CASE WHEN qualifier = 'name' THEN decode(value) END) AS name,
  max(CASE WHEN qualifier = 'birthdate' THEN decode(value) END) AS birthdate,
  max(CASE WHEN qualifier = 'mail' THEN decode(value) END) AS mail,
  max(CASE WHEN qualifier = 'sex' THEN decode(value) END) AS sex,
  max(CASE WHEN qualifier = 'username' THEN decode(value) END) AS username
FROM cur GROUP BY row_key
"""

PROFILE_RANGE_SCAN_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM profile_cells
WHERE CAST(row_key AS BLOB) >= CAST('10' AS BLOB) AND CAST(row_key AS BLOB) < CAST('11' AS BLOB)
GROUP BY row_key, family, qualifier
"""

PROFILE_LOOKUP_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM profile_cells
WHERE row_key IN ('1', '7', '30', '31', '1000001', '07', 'abc', '')
GROUP BY row_key, family, qualifier
"""

BATCH_TOTALS_SQL = """
WITH posts AS (
  SELECT batch_id, json_extract_string(value, '$.text') AS text
  FROM post_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(sum(length(text) + length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) AS BIGINT) AS n_chars
FROM posts GROUP BY batch_id
"""

# Each field as of every version at which its key was written; a state starts a period if it differs from the last.
PROFILE_HISTORY_SQL = """
WITH writes AS (
  SELECT row_key, qualifier, version, value, -1 AS change_id FROM profile_cells WHERE family = 'f1'
  UNION ALL
  SELECT row_key, qualifier, version, value, change_id FROM profile_changes WHERE family = 'f1'
), chosen AS (
  SELECT row_key, qualifier, version, decode(arg_max_null(value, change_id)) AS value FROM writes
  WHERE qualifier IN ('name', 'birthdate', 'mail', 'sex', 'username')
  GROUP BY row_key, qualifier, version
), states AS (
  SELECT m.row_key, m.version, n.value AS name, b.value AS birthdate, e.value AS mail, s.value AS sex,
    u.value AS username
  FROM (SELECT DISTINCT row_key, version FROM chosen) m
  ASOF LEFT JOIN (FROM chosen WHERE qualifier = 'name') n ON m.row_key = n.row_key AND m.version >= n.version
  ASOF LEFT JOIN (FROM chosen WHERE qualifier = 'birthdate') b ON m.row_key = b.row_key AND m.version >= b.version
  ASOF LEFT JOIN (FROM chosen WHERE qualifier = 'mail') e ON m.row_key = e.row_key AND m.version >= e.version
  ASOF LEFT JOIN (FROM chosen WHERE qualifier = 'sex') s ON m.row_key = s.row_key AND m.version >= s.version
  ASOF LEFT JOIN (FROM chosen WHERE qualifier = 'username') u ON m.row_key = u.row_key AND m.version >= u.version
), compared AS (
  SELECT *, row(name, birthdate, mail, sex, username) AS state, lag(state) OVER (PARTITION BY row_key ORDER BY version) AS before,
    row_number() OVER (PARTITION BY row_key ORDER BY version) AS nth FROM states
), periods AS (
  SELECT *, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS next
  FROM compared WHERE nth = 1 OR state IS DISTINCT FROM before
)
SELECT row_key, make_timestamp(version * 1000) AS valid_from, make_timestamp(next * 1000) AS valid_to,
  name, birthdate, mail, sex, username
FROM periods WHERE coalesce(name, birthdate, mail, sex, username) IS NOT NULL
"""

REQUEST_LOG_SQL = _PARSED_LOGS + """
, zoned AS (
  SELECT DISTINCT line_id, ip, request, status, bytes, referer, agent, req_tokens, value,
    CASE WHEN regexp_full_match(split_part(inner_text, ' ', 2), '[+-][0-9]{4}') AND len(string_split(inner_text, ' ')) = 2
         THEN ts - to_minutes(CAST(substr(inner_text, strpos(inner_text, ' ') + 1, 1) || '1' AS INTEGER) * (
           60 * CAST(substr(inner_text, strpos(inner_text, ' ') + 2, 2) AS INTEGER)
           + CAST(substr(inner_text, strpos(inner_text, ' ') + 4, 2) AS INTEGER))) END AS instant
  FROM tokens WHERE matched
)
SELECT line_id, instant AS ts, CAST(instant AS DATE) AS day, ip,
  nullif(regexp_extract(value, '{p}', 2), '-') AS client, nullif(regexp_extract(value, '{p}', 3), '-') AS "user",
  CASE WHEN len(req_tokens) = 3 THEN req_tokens[1] END AS method,
  CASE WHEN len(req_tokens) = 3 THEN req_tokens[2] END AS url,
  CASE WHEN len(req_tokens) = 3 THEN req_tokens[3] END AS protocol,
  CAST(status AS INTEGER) AS status,
  CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END AS bytes,
  nullif(referer, '-') AS referer, nullif(agent, '-') AS agent
FROM zoned WHERE instant IS NOT NULL
""".replace("{p}", LOG_PATTERN_RE2.replace("'", "''"))

WATERMARK_LOSSES_SQL = _PARSED_LOGS + """
, arrivals AS (
  SELECT ts, date_trunc('second', arrival_ts) AS batch FROM timed WHERE ts IS NOT NULL
), seen AS (
  SELECT ts, max(ts) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS newest
  FROM arrivals
)
SELECT CAST(d AS INTEGER) AS delay_minutes, CAST(count(ts) AS BIGINT) AS total, CAST(count_if(
    date_trunc('hour', ts) + INTERVAL 1 HOUR <= newest - to_minutes(CAST(d AS INTEGER))) AS BIGINT) AS lost,
  lost / nullif(total, 0) AS lost_share
FROM unnest([0, 10, 60, 180, 360, 720, 1440]) AS delays(d) LEFT JOIN seen ON true
GROUP BY d
"""

DISTINCTIVE_WORDS_SQL = _TOKENS + """
, counts AS (
  SELECT file_name, regexp_replace(lower(word), '[^a-z]', '', 'g') AS w, count(*) AS total FROM words GROUP BY ALL
), scored AS (
  SELECT file_name, w AS word, total, count(*) OVER (PARTITION BY w) AS files,
    (SELECT count(DISTINCT file_name) FROM text_lines) AS n
  FROM counts WHERE w != ''
), ranked AS (
  SELECT *, round(total * ln(n / files), 6) AS score FROM scored WHERE files < n
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank,
  word, total, files, score
FROM ranked QUALIFY rank <= 10
"""
