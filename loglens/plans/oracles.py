"""DuckDB statements that state what the jobs return, for checking them.

Each constant is plain SQL over the tables registered as views under their
own names (``log_lines``, ``log_history``, ``log_messages``).  They hold for
well-formed input, where every parse mode accepts every line, and serve as
an independent second computation of the same result.
"""

# Every raw line of log_lines.
LINES_SQL = "SELECT value FROM log_lines"

# The nine fields of each line, parsed, in the typed-table order.
PARSED_LINES_SQL = """
SELECT value->>'ip' AS ip,
       value->>'user_id' AS user_id,
       CAST(value->>'lat' AS DOUBLE) AS lat,
       CAST(value->>'lng' AS DOUBLE) AS lng,
       value->>'timestamp' AS timestamp,
       value->>'http_request' AS http_request,
       CAST(value->>'http_response' AS BIGINT) AS http_response,
       CAST(value->>'num_bytes' AS BIGINT) AS num_bytes,
       value->>'user_agent' AS user_agent
FROM log_lines
"""

# The nine fields of each line, parsed, in the SQL-job order.
PARSED_LINES_SQL_ORDER_SQL = """
SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes
FROM (""" + PARSED_LINES_SQL + ")"

# Parsed lines without user_agent.
TRIMMED_LINES_SQL = """
SELECT ip, user_id, lat, lng, timestamp, http_request, http_response, num_bytes
FROM (""" + PARSED_LINES_SQL + ")"

# Parsed lines with num_bytes below 120.
SMALL_RESPONSE_LINES_SQL = "SELECT * FROM (" + PARSED_LINES_SQL + ") WHERE num_bytes < 120"

# Parsed lines with num_bytes below 120, without user_agent.
SMALL_RESPONSE_TRIMMED_LINES_SQL = "SELECT * FROM (" + TRIMMED_LINES_SQL + ") WHERE num_bytes < 120"

_ROLLUP = """
       COUNT(*) AS page_views,
       CAST(SUM(num_bytes) AS BIGINT) AS total_bytes,
       MAX(num_bytes) AS max_bytes,
       MIN(num_bytes) AS min_bytes"""

_TIMED = """
SELECT *, CAST(substr(timestamp, 1, 19) AS TIMESTAMP) AS second_ts
FROM (""" + PARSED_LINES_SQL + ")"

# Per-user page views and bytes over parsed lines.
USER_TRAFFIC_SQL = "SELECT user_id," + _ROLLUP + " FROM (" + PARSED_LINES_SQL + ") GROUP BY user_id"

# The same rollup under the SQL job's names.
SQL_USER_TRAFFIC_SQL = """
SELECT user_id, page_views AS pageviews, total_bytes,
       max_bytes AS max_num_bytes, min_bytes AS min_num_bytes
FROM (""" + USER_TRAFFIC_SQL + ")"

# Page views per minute, labelled by the minute start as zone-less text.
MINUTE_TRAFFIC_SQL = """
SELECT COUNT(*) AS page_views,
       strftime(date_trunc('minute', second_ts), '%Y-%m-%dT%H:%M:%S') AS timestamp
FROM (""" + _TIMED + """)
GROUP BY date_trunc('minute', second_ts)
"""

# Page views per minute, keyed by the minute start.
SQL_MINUTE_TRAFFIC_SQL = """
SELECT COUNT(*) AS pageviews, date_trunc('minute', second_ts) AS minute
FROM (""" + _TIMED + """)
GROUP BY date_trunc('minute', second_ts)
"""

# Whole-second event time of each fixed-width timestamp.
EVENT_TIME_SECONDS_SQL = "SELECT timestamp, second_ts AS event_ts FROM (" + _TIMED + ")"

# Page views and bytes per (user, minute).
USER_MINUTE_TRAFFIC_SQL = """
SELECT user_id, date_trunc('minute', second_ts) AS minute,
       COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM (""" + _TIMED + """)
GROUP BY user_id, date_trunc('minute', second_ts)
"""

# Page views and total, largest and smallest bytes per minute.
MINUTE_BYTE_TRAFFIC_SQL = (
    "SELECT date_trunc('minute', second_ts) AS minute," + _ROLLUP
    + " FROM (" + _TIMED + ") GROUP BY date_trunc('minute', second_ts)"
)

# Page views and bytes per hour.
HOURLY_TRAFFIC_SQL = """
SELECT date_trunc('hour', second_ts) AS hour,
       COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM (""" + _TIMED + """)
GROUP BY date_trunc('hour', second_ts)
"""

# Page views and bytes per (day, user).
DAILY_USER_TRAFFIC_SQL = (
    "SELECT CAST(second_ts AS DATE) AS day, user_id," + _ROLLUP
    + " FROM (" + _TIMED + ") GROUP BY CAST(second_ts AS DATE), user_id"
)

# Page views and bytes per status code.
RESPONSE_CODE_TRAFFIC_SQL = (
    "SELECT http_response," + _ROLLUP + " FROM (" + PARSED_LINES_SQL + ") GROUP BY http_response"
)

# Page views and bytes per client address.
IP_TRAFFIC_SQL = "SELECT ip," + _ROLLUP + " FROM (" + PARSED_LINES_SQL + ") GROUP BY ip"

# Page views and bytes per user agent.
USER_AGENT_TRAFFIC_SQL = (
    "SELECT user_agent," + _ROLLUP + " FROM (" + PARSED_LINES_SQL + ") GROUP BY user_agent"
)

# Per-user rollup of the lines with num_bytes below 120.
SMALL_RESPONSE_USER_TRAFFIC_SQL = (
    "SELECT user_id," + _ROLLUP + " FROM (" + SMALL_RESPONSE_LINES_SQL + ") GROUP BY user_id"
)

# log_history in the typed-table order.
HISTORY_LOG_ORDER_SQL = """
SELECT ip, user_id, lat, lng, timestamp, http_request, http_response, num_bytes, user_agent
FROM log_history
"""

# log_history in the SQL-job order.
HISTORY_SQL_ORDER_SQL = """
SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes
FROM log_history
"""

# Per-user rollup of log_history.
HISTORY_USER_ROLLUP_SQL = "SELECT user_id," + _ROLLUP + " FROM log_history GROUP BY user_id"

# Per-user rollup of log_history under the SQL names.
HISTORY_SQL_USER_ROLLUP_SQL = """
SELECT user_id, COUNT(*) AS pageviews, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes,
       MAX(num_bytes) AS max_num_bytes, MIN(num_bytes) AS min_num_bytes
FROM log_history GROUP BY user_id
"""

_MESSAGE_FIELDS = """
       payload->>'user_id' AS user_id,
       payload->>'ip' AS ip,
       CAST(payload->>'lat' AS DOUBLE) AS lat,
       CAST(payload->>'lng' AS DOUBLE) AS lng,
       payload->>'timestamp' AS timestamp,
       payload->>'http_request' AS http_request,
       payload->>'user_agent' AS user_agent,
       CAST(payload->>'http_response' AS BIGINT) AS http_response,
       CAST(payload->>'num_bytes' AS BIGINT) AS num_bytes"""

# message_id and the nine payload fields of every delivery.
MESSAGE_LOGS_SQL = "SELECT message_id," + _MESSAGE_FIELDS + " FROM log_messages"

# The nine payload fields of every delivery.
MESSAGE_LOGS_NO_ID_SQL = "SELECT" + _MESSAGE_FIELDS + " FROM log_messages"

# message_id, publish time (UTC) and payload of every delivery.
MESSAGE_ROWS_SQL = """
SELECT message_id, timezone('UTC', publish_time) AS publish_time, payload FROM log_messages
"""

# Every delivery's payload as a line.
MESSAGE_PAYLOADS_SQL = "SELECT payload AS value FROM log_messages"

# Per payload minute: deliveries, those late at zero delay, and the delay that keeps them all.
MESSAGE_LATENESS_SQL = """
WITH d AS (
  SELECT message_id, receive_time,
         epoch_ms(date_trunc('millisecond', CAST(payload->>'timestamp' AS TIMESTAMPTZ))) AS e
  FROM log_messages
), m AS (
  SELECT *, max(e) OVER (ORDER BY receive_time, message_id, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         e - e % 60000 AS minute_ms
  FROM d
)
SELECT make_timestamp(minute_ms * 1000) AS minute,
       count(*) AS deliveries,
       count(*) FILTER (WHERE prior_max - (minute_ms + 60000) >= 0) AS late_at_zero_delay,
       coalesce(max(prior_max - (minute_ms + 60000) + 1) FILTER (WHERE prior_max - (minute_ms + 60000) >= 0), 0)
         AS delay_needed_ms
FROM m GROUP BY minute_ms
"""

# ISO-8601 event time of a timestamp column, to milliseconds (zone-less text is UTC).
_ISO_MS = "timezone('UTC', date_trunc('millisecond', CAST({col} AS TIMESTAMPTZ)))"

# Each history row's timestamp and its event time.
HISTORY_EVENT_TIME_SQL = "SELECT timestamp, " + _ISO_MS.format(col="timestamp") + " AS event_ts FROM log_history"

# History rows in the SQL-job order with their event time.
HISTORY_WITH_EVENT_TIME_SQL = """
SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes,
       """ + _ISO_MS.format(col="timestamp") + """ AS event_ts
FROM log_history
"""

# History rows per event-time minute, keyed by the minute start.
HISTORY_MINUTE_COUNT_SQL = """
SELECT COUNT(*) AS pageviews, date_trunc('minute', event_ts) AS minute
FROM (""" + HISTORY_WITH_EVENT_TIME_SQL + """) GROUP BY date_trunc('minute', event_ts)
"""

# History rows per event-time minute, labelled by the minute start as zone-less text.
HISTORY_MINUTE_LABEL_SQL = """
SELECT COUNT(*) AS page_views, strftime(date_trunc('minute', event_ts), '%Y-%m-%dT%H:%M:%S') AS timestamp
FROM (""" + HISTORY_WITH_EVENT_TIME_SQL + """) GROUP BY date_trunc('minute', event_ts)
"""

# Deliveries per payload event-time minute over every retained message.
MESSAGE_MINUTE_COUNT_SQL = """
SELECT COUNT(*) AS pageviews, date_trunc('minute', """ + _ISO_MS.format(col="payload->>'timestamp'") + """) AS minute
FROM log_messages GROUP BY 2
"""

# History rows per one-minute window: window start, window end and count.
HISTORY_WINDOW_COUNT_SQL = """
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       COUNT(*) AS page_views
FROM (""" + HISTORY_WITH_EVENT_TIME_SQL + """) GROUP BY 1, 2
"""

# Each history row's timestamp, event time and window bounds.
HISTORY_WINDOWS_SQL = """
SELECT timestamp, event_ts, date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end
FROM (""" + HISTORY_WITH_EVENT_TIME_SQL + ")"

# Page views and bytes per minute and status class of the lines.
STATUS_CLASS_MINUTE_TRAFFIC_SQL = """
SELECT date_trunc('minute', second_ts) AS minute,
       CASE WHEN http_response // 100 BETWEEN 2 AND 5 THEN CAST(http_response // 100 AS VARCHAR) || 'xx'
            ELSE 'other' END AS status_class,
       COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM (""" + _TIMED + """)
GROUP BY 1, 2
"""

# Stretches of minutes without lines between the first and the last minute that has some.
MINUTE_TRAFFIC_GAPS_SQL = """
SELECT minute + INTERVAL 1 MINUTE AS gap_start, after AS gap_end,
       date_diff('minute', minute, after) - 1 AS minutes
FROM (SELECT minute, lead(minute) OVER (ORDER BY minute) AS after
      FROM (SELECT DISTINCT date_trunc('minute', second_ts) AS minute FROM (""" + _TIMED + """)))
WHERE after > minute + INTERVAL 1 MINUTE
"""

# Parsed lines with their event time to milliseconds.
_TIMED_LINES_SQL = "SELECT *, " + _ISO_MS.format(col="timestamp") + " AS e FROM (" + PARSED_LINES_SQL + ")"

# Visits: lines of one user and address without a break of 30 minutes.
USER_SESSIONS_SQL = """
SELECT user_id, ip, min(e) AS session_start, max(e) AS session_end,
       COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM (SELECT *, SUM(begins) OVER (PARTITION BY user_id, ip ORDER BY e ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, CASE WHEN e - lag(e) OVER same < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
            FROM (""" + _TIMED_LINES_SQL + """) WINDOW same AS (PARTITION BY user_id, ip ORDER BY e)))
GROUP BY user_id, ip, session
"""

# Per address, its lines and the most of them in 60 seconds, with the earliest start of such a span.
CLIENT_PEAK_RATE_SQL = """
SELECT ip, COUNT(*) AS requests, MAX(inside) AS peak_requests, arg_max(e, (inside, -epoch_ms(e))) AS peak_start
FROM (SELECT ip, e, COUNT(*) OVER (PARTITION BY ip ORDER BY e RANGE BETWEEN CURRENT ROW
                                   AND INTERVAL 59999 MILLISECOND FOLLOWING) AS inside
      FROM (""" + _TIMED_LINES_SQL + """))
GROUP BY ip
"""

# Views, users, failed requests and bytes per page, without query strings.
PAGE_TRAFFIC_SQL = """
SELECT CASE WHEN len(parts) < 3 THEN '' ELSE split_part(array_to_string(parts[2:-2], ' '), '?', 1) END AS page,
       COUNT(*) AS page_views, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (http_response BETWEEN 400 AND 599) AS errors, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM (SELECT *, string_split(http_request, ' ') AS parts FROM (""" + PARSED_LINES_SQL + """))
GROUP BY 1
"""

# Every log of the three tables with its event time.
_ALL_LOGS_SQL = """
SELECT *, """ + _ISO_MS.format(col="timestamp") + """ AS event_ts FROM (
  FROM log_history UNION ALL BY NAME FROM (""" + PARSED_LINES_SQL + """)
  UNION ALL BY NAME FROM (""" + MESSAGE_LOGS_NO_ID_SQL + """))
"""

# Each distinct log of the three tables and how many rows it stands for.
MERGED_LOGS_SQL = """
SELECT event_ts, ip, user_id, lat, lng, http_request, http_response, num_bytes, user_agent, COUNT(*) AS copies
FROM (""" + _ALL_LOGS_SQL + """) GROUP BY ALL
"""

# Users of each first week who came back in each later week.
USER_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week
              FROM (""" + _ALL_LOGS_SQL + """) WHERE user_id <> 'anonymous'),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM seen GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, COUNT(*) AS users,
       (SELECT COUNT(*) FROM cohorts AS c WHERE c.cohort_week = cohorts.cohort_week) AS cohort_users
FROM seen JOIN cohorts USING (user_id) GROUP BY cohort_week, week
"""

# Lines, distinct users and bytes per day.
DAILY_TRAFFIC_SQL = """
SELECT CAST(second_ts AS DATE) AS day, COUNT(*) AS page_views, COUNT(DISTINCT user_id) AS users,
       CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM (""" + _TIMED + """) GROUP BY 1
"""

# Every minute of the history beside the median of its hour of the week.
UNUSUAL_MINUTES_SQL = """
WITH counts AS (SELECT * FROM (""" + HISTORY_MINUTE_COUNT_SQL + """)),
minutes AS (
  SELECT minute, COALESCE(pageviews, 0) AS page_views, dayofweek(minute) AS weekday, hour(minute) AS hour
  FROM (SELECT unnest(generate_series(MIN(minute), MAX(minute), INTERVAL 1 MINUTE)) AS minute FROM counts)
  LEFT JOIN counts USING (minute)),
distances AS (
  SELECT *, ABS(page_views - usual) AS apart
  FROM minutes JOIN (SELECT weekday, hour, MEDIAN(page_views) AS usual FROM minutes GROUP BY ALL) USING (weekday, hour))
SELECT minute, page_views, usual, spread, apart > 5 * GREATEST(spread, 1) AS unusual
FROM distances JOIN (SELECT weekday, hour, MEDIAN(apart) AS spread FROM distances GROUP BY ALL) USING (weekday, hour)
"""
