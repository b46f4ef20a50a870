"""DuckDB statements that state independently what the plans compute.

Each constant is a complete query over views named after the tables
(``log_lines``, ``log_files``, ``domain_registry``, ``country_map``,
``billing_periods``) for the default billing period. They are written from the
billing rules, not from the Spark plans, and the test suite runs both on the
same tables and compares the results. Queries whose output is random or
approximate by design have no statement here.
"""

from __future__ import annotations

from edgemeter import config as C

_START = C.DEFAULT_PERIOD.start.strftime("%Y-%m-%d %H:%M:%S")
_END = C.DEFAULT_PERIOD.end.strftime("%Y-%m-%d %H:%M:%S")
_REGION_VALUES = ", ".join(f"('{r}', {i})" for i, r in enumerate(C.REGIONS))
_REGION_LIST = "[" + ", ".join(f"'{r}'" for r in C.REGIONS) + "]"

# Parsing and classification of every distinct line position.
LINE_CTES = f"""
lines AS (SELECT DISTINCT file_name, line_no, value FROM log_lines),
parsed AS (
  SELECT file_name, line_no, value, len(t) AS n_fields,
         t[1] AS log_date, t[2] AS log_time, t[3] AS client_ip, t[4] AS method,
         t[5] AS uri, t[6] AS status, t[7] AS bytes_raw, t[8] AS time_taken,
         t[9] AS referer, t[10] AS user_agent, t[11] AS cookie, t[12] AS country_code
  FROM (SELECT *, string_split(value, chr(9)) AS t FROM lines)
),
typed AS (
  SELECT *,
    CASE WHEN n_fields >= 2
              AND regexp_full_match(log_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              AND regexp_full_match(log_time, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN try_strptime(log_date || ' ' || log_time, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(bytes_raw, '[+-]?[0-9]+') THEN TRY_CAST(bytes_raw AS BIGINT) END AS bytes,
    CASE WHEN n_fields >= 5 THEN nullif(regexp_extract(uri, '/(.+?).cdn.example/', 1), '') END AS domain
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN value = '' THEN 'blank_line'
         WHEN starts_with(value, '#') THEN 'comment'
         WHEN n_fields < 2 OR ts IS NULL THEN 'bad_timestamp'
         WHEN ts < TIMESTAMP '{_START}' OR ts > TIMESTAMP '{_END}' THEN 'out_of_period'
         WHEN n_fields < 5 THEN 'too_few_fields'
         WHEN domain IS NULL THEN 'no_domain'
         WHEN n_fields < 12 THEN 'too_few_fields'
         WHEN bytes IS NULL THEN 'bad_bytes'
         ELSE 'ok' END AS line_status,
    CASE WHEN value = '' THEN 'blank_line'
         WHEN starts_with(value, '#') THEN 'comment'
         WHEN n_fields < 2 OR ts IS NULL THEN 'bad_timestamp'
         WHEN n_fields < 5 THEN 'too_few_fields'
         WHEN domain IS NULL THEN 'no_domain'
         WHEN n_fields < 12 THEN 'too_few_fields'
         WHEN bytes IS NULL THEN 'bad_bytes'
         ELSE 'ok' END AS any_time_status
  FROM typed
),
ok AS (SELECT * FROM classified WHERE line_status = 'ok'),
usable AS (SELECT * FROM classified WHERE any_time_status = 'ok'),
cmap AS (SELECT country_code, arg_max(region, line_no) AS region FROM country_map GROUP BY country_code),
regions AS (SELECT * FROM (VALUES {_REGION_VALUES}) g(region, region_order)),
reg_domains AS (SELECT DISTINCT domain FROM domain_registry),
records AS (
  SELECT c.file_name, c.line_no,
         CASE WHEN c.line_status = 'ok' THEN c.domain ELSE 'Invalid/Error' END AS domain,
         CASE WHEN c.line_status = 'ok' THEN coalesce(m.region, 'None') ELSE 'None' END AS region,
         CASE WHEN c.line_status = 'ok' THEN c.bytes ELSE 0 END AS bytes
  FROM classified c LEFT JOIN cmap m ON c.country_code = m.country_code
  WHERE c.line_status IN ('ok', 'too_few_fields', 'no_domain')
),
totals AS (
  SELECT domain, region, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests
  FROM records GROUP BY domain, region
),
registry AS (SELECT row_number() OVER () AS reg_id, * FROM domain_registry),
summary_long AS (
  SELECT r.reg_id, r.domain, r.account_id, r.project_id, r.ssl_type, g.region, g.region_order,
         coalesce(t.bytes, 0) AS bytes, coalesce(t.requests, 0) AS requests
  FROM registry r CROSS JOIN regions g
  LEFT JOIN totals t ON t.domain = r.domain AND t.region = g.region
),
summary AS (
  SELECT reg_id, any_value(domain) AS domain, any_value(account_id) AS account_id,
         any_value(project_id) AS project_id, any_value(ssl_type) AS ssl_type,
         map(list(region ORDER BY region_order), list(bytes ORDER BY region_order)) AS bandwidth,
         map(list(region ORDER BY region_order), list(requests ORDER BY region_order)) AS request_count
  FROM summary_long GROUP BY reg_id
)"""


def _with(body: str) -> str:
    return f"WITH {LINE_CTES}\n{body}"


SCAN_ACCESS_LOGS = _with("SELECT file_name, line_no, value FROM lines")
SCAN_DOMAIN_REGISTRY = "SELECT domain, account_id, ssl_type, project_id FROM domain_registry"
SCAN_COUNTRY_MAP = "SELECT line_no, country_code, region FROM country_map"
DROP_COMMENT_LINES = _with("SELECT file_name, line_no, value FROM lines WHERE NOT starts_with(value, '#')")
PARSE_LOG_FIELDS = _with(
    """SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields,
       log_date AS f1, log_time AS f2, client_ip AS f3, method AS f4, uri AS f5, status AS f6,
       bytes_raw AS f7, time_taken AS f8, referer AS f9, user_agent AS f10, cookie AS f11,
       country_code AS f12
FROM parsed WHERE NOT starts_with(value, '#')"""
)
PARSE_EVENT_TIME = _with(
    "SELECT file_name, line_no, ts FROM typed WHERE value <> '' AND NOT starts_with(value, '#')"
)
FILTER_BILLING_PERIOD = _with(
    f"""SELECT file_name, line_no, ts, value FROM typed
WHERE NOT starts_with(value, '#') AND ts BETWEEN TIMESTAMP '{_START}' AND TIMESTAMP '{_END}'"""
)
EXTRACT_DOMAIN = _with(
    "SELECT file_name, line_no, uri, domain FROM typed WHERE NOT starts_with(value, '#') AND n_fields >= 5"
)
PARSE_BYTES = _with(
    "SELECT file_name, line_no, bytes_raw, bytes FROM typed WHERE NOT starts_with(value, '#') AND n_fields >= 7"
)
CLASSIFY_LOG_LINES = _with("SELECT file_name, line_no, line_status FROM classified")
INGEST_ACCESS_LOGS = _with(
    """SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields, log_date, log_time, ts,
       client_ip, method, uri, status, bytes_raw, bytes, time_taken, referer, user_agent, cookie,
       country_code, domain
FROM typed WHERE value <> '' AND NOT starts_with(value, '#')"""
)
USAGE_RECORDS = _with("SELECT file_name, line_no, domain, region, bytes FROM records")
REJECTED_RECORDS = _with(
    """SELECT file_name, line_no, line_status AS reason, value AS raw_line FROM classified
WHERE line_status IN ('too_few_fields', 'no_domain', 'blank_line', 'bad_timestamp', 'bad_bytes')"""
)
PROJECT_REGISTRY = "SELECT domain, account_id, project_id, ssl_type FROM domain_registry"
REGION_LOOKUP = _with(
    f"""SELECT t.file_name, t.line_no, t.country_code, coalesce(m.region, 'None') AS region
FROM typed t LEFT JOIN cmap m ON t.country_code = m.country_code
WHERE NOT starts_with(t.value, '#') AND t.n_fields >= 12
  AND t.ts BETWEEN TIMESTAMP '{_START}' AND TIMESTAMP '{_END}'"""
)
COUNTRY_MAP_LAST_WINS = _with("SELECT country_code, region FROM cmap")
IDLE_DOMAINS = _with(
    """SELECT domain, account_id, project_id, ssl_type FROM domain_registry
WHERE domain NOT IN (SELECT domain FROM records)"""
)
ATTACH_DOMAIN_DETAILS = _with(
    """SELECT r.domain, r.account_id, r.project_id, r.ssl_type, t.region, t.bytes, t.requests
FROM totals t JOIN domain_registry r ON r.domain = t.domain"""
)
BANDWIDTH_BY_REGION = _with("SELECT domain, region, bytes FROM totals")
REQUESTS_BY_REGION = _with("SELECT domain, region, requests FROM totals")
DENSE_USAGE_BY_DOMAIN = _with(
    f"""SELECT d.domain,
       map({_REGION_LIST}, list(coalesce(t.bytes, 0) ORDER BY g.region_order)) AS bandwidth,
       map({_REGION_LIST}, list(coalesce(t.requests, 0) ORDER BY g.region_order)) AS request_count
FROM (SELECT DISTINCT domain FROM totals) d CROSS JOIN regions g
LEFT JOIN totals t ON t.domain = d.domain AND t.region = g.region
GROUP BY d.domain"""
)
ZERO_USAGE_ROWS = _with(
    f"""SELECT domain, account_id, project_id, ssl_type,
       map({_REGION_LIST}, [0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[]) AS bandwidth,
       map({_REGION_LIST}, [0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[]) AS request_count
FROM domain_registry WHERE domain NOT IN (SELECT domain FROM records)"""
)
ALL_DOMAIN_USAGE = _with(
    "SELECT domain, account_id, project_id, ssl_type, bandwidth, request_count FROM summary"
)
SINK_USAGE_SUMMARY = ALL_DOMAIN_USAGE
BANDWIDTH_EVENTS = _with(
    """SELECT 'bandwidthOut' AS metric, domain, project_id, coalesce(ssl_type, '') AS ssl_type,
       region, bytes AS quantity FROM summary_long"""
)
REQUEST_COUNT_EVENTS = _with(
    """SELECT 'requestCount' AS metric, domain, project_id, coalesce(ssl_type, '') AS ssl_type,
       region, requests AS quantity FROM summary_long"""
)
EVENT_ENVELOPE = _with(
    f"""SELECT metric, project_id, domain, 'CDN' AS offer_model,
       '{C.DEFAULT_PERIOD.start_text}' AS period_start, '{C.DEFAULT_PERIOD.end_text}' AS period_end,
       region, ssl_type, quantity
FROM (
  SELECT 'bandwidthOut' AS metric, domain, project_id, coalesce(ssl_type, '') AS ssl_type,
         region, bytes AS quantity FROM summary_long
  UNION ALL
  SELECT 'requestCount', domain, project_id, coalesce(ssl_type, ''), region, requests FROM summary_long
)"""
)
BILLING_RUN_STRICT = _with(
    """SELECT line_status, count(*) AS lines FROM classified
WHERE line_status IN ('blank_line', 'bad_timestamp', 'bad_bytes') GROUP BY line_status"""
)
ACCOUNT_USAGE_BY_REGION = _with(
    """SELECT account_id, region, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(sum(requests) AS BIGINT) AS requests
FROM summary_long GROUP BY account_id, region"""
)
PROJECT_USAGE_TOTALS = _with(
    """SELECT project_id, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(requests) AS BIGINT) AS requests,
       count(DISTINCT domain) AS domains
FROM summary_long GROUP BY project_id"""
)
REGION_SHARE_BY_ACCOUNT = _with(
    """SELECT account_id, region,
       CASE WHEN sum(bytes) OVER (PARTITION BY account_id) <> 0
            THEN bytes / sum(bytes) OVER (PARTITION BY account_id) END AS share
FROM (SELECT account_id, region, sum(bytes) AS bytes FROM summary_long GROUP BY account_id, region)"""
)
USAGE_ROLLUP_ACCOUNT_REGION = _with(
    """SELECT account_id, region, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(sum(requests) AS BIGINT) AS requests
FROM summary_long GROUP BY CUBE (account_id, region)"""
)
PERIOD_RECONCILIATION = _with(
    """SELECT metric, billed, expected, billed - expected AS difference FROM (
  SELECT 'bandwidthOut' AS metric,
         (SELECT CAST(sum(bytes) AS BIGINT) FROM summary_long) AS billed,
         (SELECT CAST(coalesce(sum(r.bytes), 0) AS BIGINT) FROM records r JOIN domain_registry g ON g.domain = r.domain) AS expected
  UNION ALL
  SELECT 'requestCount',
         (SELECT CAST(sum(requests) AS BIGINT) FROM summary_long),
         (SELECT count(*) FROM records r JOIN domain_registry g ON g.domain = r.domain)
)"""
)
UNREGISTERED_DOMAIN_TRAFFIC = _with(
    r"""SELECT o.domain, CAST(sum(o.bytes) AS BIGINT) AS bytes, count(*) AS requests,
       bool_or(n.k IS NOT NULL) AS near_match
FROM ok o
LEFT JOIN (SELECT DISTINCT lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')) AS k FROM domain_registry) n
  ON n.k = lower(regexp_replace(o.domain, '^\s+|\s+$', '', 'g'))
WHERE o.domain NOT IN (SELECT domain FROM reg_domains)
GROUP BY o.domain"""
)
UNMAPPED_COUNTRY_CODES = _with(
    """SELECT country_code, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM ok
WHERE country_code NOT IN (SELECT country_code FROM country_map) GROUP BY country_code"""
)
USAGE_BY_COUNTRY = _with(
    """SELECT o.country_code, coalesce(any_value(m.region), 'None') AS region,
       CAST(sum(o.bytes) AS BIGINT) AS bytes, count(*) AS requests
FROM ok o LEFT JOIN cmap m ON m.country_code = o.country_code GROUP BY o.country_code"""
)
REGISTRY_DUPLICATES = """SELECT domain, count(*) AS rows, count(DISTINCT account_id) AS accounts,
       count(DISTINCT (domain, account_id, coalesce(ssl_type, chr(0)), ssl_type IS NULL, project_id)) = 1 AS identical
FROM domain_registry GROUP BY domain HAVING count(*) > 1"""
COUNTRY_MAP_CONFLICTS = """SELECT country_code, count(*) AS lines, count(DISTINCT region) AS regions,
       arg_max(region, line_no) AS winning_region
FROM country_map GROUP BY country_code HAVING count(*) > 1"""
TOP_DOMAINS_BY_BYTES = _with(
    """SELECT CAST(rank AS INTEGER) AS rank, domain, bytes, requests FROM (
  SELECT row_number() OVER (ORDER BY bytes DESC, domain) AS rank, * FROM (
    SELECT domain, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests FROM ok
    WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY domain))
WHERE rank <= 20"""
)
TOP_URIS_BY_DOMAIN = _with(
    """SELECT domain, CAST(rank AS INTEGER) AS rank, uri, requests, bytes FROM (
  SELECT row_number() OVER (PARTITION BY domain ORDER BY requests DESC, uri) AS rank, * FROM (
    SELECT domain, uri, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM ok
    WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY domain, uri))
WHERE rank <= 10"""
)
TOP_REFERER_HOSTS_BY_DOMAIN = _with(
    """SELECT domain, CAST(rank AS INTEGER) AS rank, host, requests FROM (
  SELECT row_number() OVER (PARTITION BY domain ORDER BY requests DESC, host) AS rank, * FROM (
    SELECT domain, host, count(*) AS requests FROM (
      SELECT domain, lower(regexp_extract(r, '^.*?://([^/]*)', 1)) AS host, r FROM (
        SELECT domain, CASE WHEN length(referer) >= 2 AND starts_with(referer, '"') AND ends_with(referer, '"')
                            THEN referer[2:length(referer) - 1] ELSE referer END AS r
        FROM ok WHERE domain IN (SELECT domain FROM reg_domains)))
    WHERE contains(r, '://') GROUP BY domain, host))
WHERE rank <= 5"""
)
STATUS_CLASS_MIX = _with(
    """SELECT domain, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(status, '2[0-9][0-9]')) AS s2xx,
       count(*) FILTER (WHERE regexp_full_match(status, '3[0-9][0-9]')) AS s3xx,
       count(*) FILTER (WHERE regexp_full_match(status, '4[0-9][0-9]')) AS s4xx,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) AS s5xx,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(status, '[2-5][0-9][0-9]'), false)) AS other
FROM ok WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY domain"""
)
BOT_TRAFFIC_SHARE = _with(
    """SELECT domain, count(*) AS requests, count(*) FILTER (WHERE bot) AS bot_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE bot), 0) AS BIGINT) AS bot_bytes,
       count(*) FILTER (WHERE bot) / count(*) AS bot_share
FROM (SELECT *, regexp_matches(lower(user_agent), 'bot|crawler|spider') AS bot FROM ok
      WHERE domain IN (SELECT domain FROM reg_domains))
GROUP BY domain"""
)
DISTINCT_CLIENTS_BY_DOMAIN = _with(
    """SELECT domain, count(DISTINCT client_ip) AS clients, count(*) AS requests FROM ok
WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY domain"""
)
RESPONSE_SIZE_HISTOGRAM = _with(
    """SELECT CAST(CASE WHEN bytes >= 1 THEN bit_length(bin(bytes)) / 8 - 1 ELSE -1 END AS INTEGER) AS bucket,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ok GROUP BY ALL"""
)
REPEATED_REQUEST_LINES = _with(
    """SELECT domain, CAST(sum(copies) AS BIGINT) AS repeated_lines,
       CAST(sum(bytes * copies) AS BIGINT) AS repeated_bytes FROM (
  SELECT file_name, value, any_value(domain) AS domain, any_value(bytes) AS bytes, count(*) AS copies
  FROM ok WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY file_name, value HAVING count(*) > 1)
GROUP BY domain"""
)
LATENCY_PERCENTILES_BY_POP = _with(
    """SELECT pop, count(*) AS requests,
       CAST(quantile_disc(ms, 0.50) AS BIGINT) AS p50_ms,
       CAST(quantile_disc(ms, 0.95) AS BIGINT) AS p95_ms,
       CAST(quantile_disc(ms, 0.99) AS BIGINT) AS p99_ms
FROM (SELECT regexp_extract(file_name, 'edge-([^-]*)', 1) AS pop, TRY_CAST(time_taken AS BIGINT) AS ms
      FROM ok WHERE regexp_full_match(time_taken, '[0-9]+'))
GROUP BY pop"""
)
DAILY_DOMAIN_USAGE = _with(
    """SELECT domain, CAST(ts AS DATE) AS day, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests
FROM usable WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY ALL"""
)
HOURLY_REGION_USAGE = _with(
    """SELECT coalesce(m.region, 'None') AS region, date_trunc('hour', u.ts) AS hour_start,
       CAST(sum(u.bytes) AS BIGINT) AS bytes, count(*) AS requests
FROM usable u LEFT JOIN cmap m ON m.country_code = u.country_code GROUP BY ALL"""
)
POP_HOURLY_USAGE = _with(
    """SELECT regexp_extract(file_name, 'edge-([^-]*)', 1) AS pop, date_trunc('hour', ts) AS hour_start,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests
FROM usable GROUP BY ALL"""
)
_FIVE_MINUTE = f"""buckets AS (
  SELECT domain, CAST(floor(epoch(ts - TIMESTAMP '{_START}') / 300) AS BIGINT) AS bucket,
         CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests
  FROM ok WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY ALL
)"""
BURSTABLE_95TH_PERCENTILE = _with(
    f""", {_FIVE_MINUTE},
n AS (SELECT CAST(epoch(TIMESTAMP '{_END}' - TIMESTAMP '{_START}') / 300 AS BIGINT) + 1 AS n),
per AS (SELECT domain, list(bytes) AS sums FROM buckets GROUP BY domain),
padded AS (
  SELECT d.domain,
         list_sort(list_concat(coalesce(p.sums, []::BIGINT[]),
                               [0::BIGINT FOR x IN range((SELECT n FROM n) - len(coalesce(p.sums, [])))]),
                   'DESC')[(SELECT n FROM n) // 20 + 1] AS p95
  FROM reg_domains d LEFT JOIN per p ON p.domain = d.domain
)
SELECT domain, CAST(p95 AS BIGINT) AS p95_bytes, p95 * 8 / 300 AS bits_per_second FROM padded"""
)
PEAK_FIVE_MINUTE_BANDWIDTH = _with(
    f""", {_FIVE_MINUTE}
SELECT domain, TIMESTAMP '{_START}' + to_seconds(bucket * 300) AS bucket_start, bytes AS peak_bytes, requests
FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY bytes DESC, bucket) AS rn FROM buckets)
WHERE rn = 1"""
)
ROLLING_7DAY_DOMAIN_USAGE = _with(
    """, daily AS (
  SELECT domain, CAST(ts AS DATE) AS day, sum(bytes) AS bytes FROM usable
  WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY ALL
)
SELECT a.domain, a.day, CAST(sum(b.bytes) AS BIGINT) AS bytes_7d, CAST(count(*) AS INTEGER) AS days_active
FROM daily a JOIN daily b ON a.domain = b.domain AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.domain, a.day"""
)
HOURLY_TRAFFIC_ANOMALIES = _with(
    """, hourly AS (
  SELECT domain, date_trunc('hour', ts) AS hour_start, count(*) AS requests FROM usable
  WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY ALL
),
grid AS (
  SELECT d.domain, h.hour_start, coalesce(x.requests, 0) AS requests
  FROM (SELECT DISTINCT domain FROM hourly) d
  CROSS JOIN (SELECT unnest(range(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-04-01 00:00:00',
                                  INTERVAL 1 HOUR)) AS hour_start) h
  LEFT JOIN hourly x ON x.domain = d.domain AND x.hour_start = h.hour_start
),
scored AS (
  SELECT domain, hour_start, requests,
         avg(requests) OVER w AS baseline_mean, stddev_pop(requests) OVER w AS baseline_std
  FROM grid
  WINDOW w AS (PARTITION BY domain ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT domain, hour_start, requests, baseline_mean, baseline_std FROM scored
WHERE hour_start BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-31 23:00:00'
  AND requests >= 10 AND requests > baseline_mean + 3 * baseline_std"""
)
WEEKLY_ACCOUNT_GROWTH = _with(
    """, weekly AS (
  SELECT a.account_id, CAST(date_trunc('week', u.ts) AS DATE) AS week_start, sum(u.bytes) AS bytes
  FROM usable u JOIN (SELECT DISTINCT account_id, domain FROM domain_registry) a ON a.domain = u.domain
  GROUP BY ALL
)
SELECT w.account_id, w.week_start, CAST(w.bytes AS BIGINT) AS bytes,
       CAST(coalesce(p.bytes, 0) AS BIGINT) AS prev_bytes,
       CASE WHEN coalesce(p.bytes, 0) <> 0 THEN w.bytes / p.bytes - 1 END AS growth
FROM weekly w LEFT JOIN weekly p ON p.account_id = w.account_id AND p.week_start = w.week_start - 7
WHERE w.bytes > 0"""
)
FIRST_SEEN_DOMAINS = _with(
    """SELECT domain, min(ts) AS first_seen, max(ts) AS last_seen,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS INTEGER) AS active_days
FROM usable WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY domain"""
)
DAILY_ERROR_RATE = _with(
    """SELECT domain, CAST(ts AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) AS errors,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) / count(*) AS error_rate
FROM usable WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY ALL"""
)
CLIENT_SESSIONS = _with(
    """, marked AS (
  SELECT domain, client_ip, user_agent, ts, bytes,
         CASE WHEN epoch(ts - lag(ts) OVER k) > 1800 OR lag(ts) OVER k IS NULL THEN 1 ELSE 0 END AS new_session
  FROM ok WHERE domain IN (SELECT domain FROM reg_domains)
  WINDOW k AS (PARTITION BY domain, client_ip, user_agent ORDER BY ts)
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY domain, client_ip, user_agent ORDER BY ts
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked
)
SELECT domain, client_ip, user_agent, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY domain, client_ip, user_agent, session_no"""
)
SESSION_STATS_BY_DOMAIN = _with(
    """, marked AS (
  SELECT domain, client_ip, user_agent, ts,
         CASE WHEN epoch(ts - lag(ts) OVER k) > 1800 OR lag(ts) OVER k IS NULL THEN 1 ELSE 0 END AS new_session
  FROM ok WHERE domain IN (SELECT domain FROM reg_domains)
  WINDOW k AS (PARTITION BY domain, client_ip, user_agent ORDER BY ts)
),
sessions AS (
  SELECT domain, client_ip, user_agent, session_no, count(*) AS requests,
         epoch(max(ts) - min(ts)) AS duration_s
  FROM (SELECT *, sum(new_session) OVER (PARTITION BY domain, client_ip, user_agent ORDER BY ts
                                         ROWS UNBOUNDED PRECEDING) AS session_no FROM marked)
  GROUP BY ALL
)
SELECT domain, count(*) AS sessions, avg(requests) AS avg_requests, avg(duration_s) AS avg_duration_s
FROM sessions GROUP BY domain"""
)
BOUNDARY_SECOND_LINES = _with(
    """, p AS (
  SELECT period_name,
         try_strptime(start_text, '%Y-%m-%dT%H:%M:%SZ') AS s, try_strptime(end_text, '%Y-%m-%dT%H:%M:%SZ') AS e
  FROM billing_periods
),
shared AS (SELECT DISTINCT a.e AS boundary FROM p a JOIN p b ON a.e = b.s AND a.period_name <> b.period_name)
SELECT x.boundary,
       (SELECT count(*) FROM p WHERE p.e = x.boundary) AS periods_ending,
       (SELECT count(*) FROM p WHERE p.s = x.boundary) AS periods_starting,
       (SELECT count(*) FROM usable u WHERE u.ts = x.boundary) AS lines,
       (SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) FROM usable u WHERE u.ts = x.boundary) AS bytes
FROM shared x"""
)
FILE_ARRIVAL_LAG = _with(
    """, newest AS (
  SELECT file_name, max(ts) AS newest_line FROM typed
  WHERE value <> '' AND NOT starts_with(value, '#') GROUP BY file_name
)
SELECT f.file_name, f.deliveries, f.first_arrived_at, n.newest_line,
       CAST(trunc(epoch(f.first_arrived_at) - epoch(n.newest_line)) AS BIGINT) AS lag_seconds
FROM (SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived_at
      FROM log_files GROUP BY file_name) f
LEFT JOIN newest n ON n.file_name = f.file_name"""
)
LATE_LINES_BY_FILE = _with(
    """SELECT file_name, count(*) AS late_lines, min(ts) AS oldest FROM typed
WHERE value <> '' AND NOT starts_with(value, '#')
  AND ts < strptime(regexp_extract(file_name, 'access_([0-9]{10})', 1), '%Y%m%d%H')
GROUP BY file_name"""
)
REDELIVERED_FILES = """SELECT coalesce(l.file_name, f.file_name) AS file_name,
       coalesce(f.deliveries, 0) AS deliveries, coalesce(l.lines, 0) AS lines,
       coalesce(l.rows_, 0) - coalesce(l.lines, 0) AS repeated_rows
FROM (SELECT file_name, count(DISTINCT line_no) AS lines, count(*) AS rows_ FROM log_lines GROUP BY file_name) l
FULL JOIN (SELECT file_name, count(*) AS deliveries FROM log_files GROUP BY file_name) f
  ON f.file_name = l.file_name
WHERE coalesce(f.deliveries, 0) > 1 OR coalesce(l.rows_, 0) > coalesce(l.lines, 0)"""
HEADER_ONLY_FILES = _with(
    """SELECT file_name, count(*) AS lines FROM lines GROUP BY file_name
HAVING bool_and(value = '' OR starts_with(value, '#'))"""
)
FILES_WITH_FATAL_LINES = _with(
    """SELECT file_name,
       count(*) FILTER (WHERE line_status = 'blank_line') AS blank_lines,
       count(*) FILTER (WHERE line_status = 'bad_timestamp') AS bad_timestamp_lines,
       count(*) FILTER (WHERE line_status = 'bad_bytes') AS bad_bytes_lines
FROM classified WHERE line_status IN ('blank_line', 'bad_timestamp', 'bad_bytes') GROUP BY file_name"""
)
REJECT_REASON_COUNTS = _with("SELECT line_status, count(*) AS lines FROM classified GROUP BY line_status")
LATE_USAGE_ADJUSTMENTS = _with(
    """, arrivals AS (SELECT file_name, min(arrived_at) AS first_arrived_at FROM log_files GROUP BY file_name)
SELECT r.domain, r.region, CAST(sum(r.bytes) AS BIGINT) AS bytes, count(*) AS requests
FROM records r LEFT JOIN arrivals a ON a.file_name = r.file_name
WHERE (a.first_arrived_at IS NULL OR a.first_arrived_at > TIMESTAMP '2026-03-23 00:00:00')
  AND r.domain IN (SELECT domain FROM reg_domains)
GROUP BY r.domain, r.region"""
)
HEAVY_HITTER_URIS_EXACT = _with(
    """SELECT uri, count(*) AS requests FROM ok GROUP BY uri
HAVING count(*) >= 0.001 * (SELECT count(*) FROM ok)"""
)
BYTES_QUANTILES_EXACT = _with(
    """SELECT coalesce(m.region, 'None') AS region, count(*) AS requests, list(o.bytes ORDER BY o.bytes) AS sorted_bytes
FROM ok o LEFT JOIN cmap m ON m.country_code = o.country_code GROUP BY ALL"""
)
LATENCY_BY_DOMAIN_EXACT = _with(
    """SELECT domain, count(*) AS requests, list(TRY_CAST(time_taken AS BIGINT) ORDER BY TRY_CAST(time_taken AS BIGINT)) AS sorted_ms
FROM ok WHERE domain IN (SELECT domain FROM reg_domains) AND regexp_full_match(time_taken, '[0-9]+')
GROUP BY domain"""
)
AUDIT_CANDIDATE_LINES = _with(
    """SELECT domain, file_name, line_no, value FROM ok WHERE domain IN (SELECT domain FROM reg_domains)"""
)

REGISTRY_LINKED_GROUPS = """WITH RECURSIVE links AS (
  SELECT DISTINCT a.domain AS x, b.domain AS y FROM domain_registry a
  JOIN domain_registry b ON a.account_id = b.account_id OR a.project_id = b.project_id
),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y)
SELECT x AS domain, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x"""
_BACKFILL_CTES = """, p AS (
  SELECT period_name, start_text, end_text,
         strptime(start_text, '%Y-%m-%dT%H:%M:%SZ') AS s, strptime(end_text, '%Y-%m-%dT%H:%M:%SZ') AS e
  FROM billing_periods
),
precs AS (
  SELECT p.period_name,
         CASE WHEN c.any_time_status = 'ok' THEN c.domain ELSE 'Invalid/Error' END AS domain,
         CASE WHEN c.any_time_status = 'ok' THEN coalesce(m.region, 'None') ELSE 'None' END AS region,
         CASE WHEN c.any_time_status = 'ok' THEN c.bytes ELSE 0 END AS bytes
  FROM classified c JOIN p ON c.ts BETWEEN p.s AND p.e
  LEFT JOIN cmap m ON m.country_code = c.country_code
  WHERE c.any_time_status IN ('ok', 'too_few_fields', 'no_domain')
),
ptotals AS (
  SELECT period_name, domain, region, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS requests
  FROM precs GROUP BY ALL
),
metrics AS (SELECT * FROM (VALUES ('bandwidthOut'), ('requestCount')) m(metric))"""
BACKFILL_EVENTS_WITHOUT_IDS = _with(
    _BACKFILL_CTES
    + """
SELECT mm.metric, r.project_id, r.domain, 'CDN' AS offer_model, p.start_text AS period_start,
       p.end_text AS period_end, g.region, coalesce(r.ssl_type, '') AS ssl_type,
       CASE WHEN mm.metric = 'bandwidthOut' THEN coalesce(t.bytes, 0) ELSE coalesce(t.requests, 0) END AS quantity,
       p.period_name
FROM registry r CROSS JOIN p CROSS JOIN regions g CROSS JOIN metrics mm
LEFT JOIN ptotals t ON t.period_name = p.period_name AND t.domain = r.domain AND t.region = g.region"""
)
BILLING_LEDGER = _with(
    _BACKFILL_CTES
    + """,
tuples AS (
  SELECT domain, account_id, project_id, coalesce(ssl_type, '') AS ssl_type, count(*) AS registrations
  FROM domain_registry GROUP BY ALL
)
SELECT p.period_name, mm.metric, g.region, r.domain, r.account_id, r.project_id, r.ssl_type,
       CASE WHEN mm.metric = 'bandwidthOut' THEN coalesce(t.bytes, 0) ELSE coalesce(t.requests, 0) END AS quantity,
       r.registrations
FROM tuples r CROSS JOIN p CROSS JOIN regions g CROSS JOIN metrics mm
LEFT JOIN ptotals t ON t.period_name = p.period_name AND t.domain = r.domain AND t.region = g.region"""
)

REJECTS_BY_FILE_AND_REASON = _with(
    """SELECT file_name, regexp_extract(file_name, 'edge-([^-]*)', 1) AS pop, line_status AS reason,
       count(*) AS lines
FROM classified WHERE line_status IN ('too_few_fields', 'no_domain', 'blank_line', 'bad_timestamp', 'bad_bytes')
GROUP BY ALL"""
)
PERIOD_COMPARISON = _with(
    _BACKFILL_CTES
    + """
SELECT domain, region,
       CAST(coalesce(sum(bytes) FILTER (WHERE period_name = '2026-03-w2'), 0) AS BIGINT) AS first_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE period_name = '2026-03-w3'), 0) AS BIGINT) AS second_bytes,
       CAST(coalesce(sum(requests) FILTER (WHERE period_name = '2026-03-w2'), 0) AS BIGINT) AS first_requests,
       CAST(coalesce(sum(requests) FILTER (WHERE period_name = '2026-03-w3'), 0) AS BIGINT) AS second_requests,
       CAST(coalesce(sum(bytes) FILTER (WHERE period_name = '2026-03-w3'), 0)
            - coalesce(sum(bytes) FILTER (WHERE period_name = '2026-03-w2'), 0) AS BIGINT) AS bytes_change
FROM ptotals WHERE period_name IN ('2026-03-w2', '2026-03-w3') AND domain IN (SELECT domain FROM reg_domains)
GROUP BY domain, region"""
)

# Statements by the name of the query they describe.
# Silent hours, grouped into runs by their distance from their rank.
EDGE_LOG_GAPS = f"""WITH {LINE_CTES},
nodes AS (SELECT split_part(file_name, '/', 1) AS node FROM log_lines
          UNION SELECT split_part(file_name, '/', 1) FROM log_files),
hours AS (SELECT unnest(generate_series(TIMESTAMP '{_START}', TIMESTAMP '{_END}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h),
active AS (SELECT DISTINCT split_part(file_name, '/', 1) AS node, date_trunc('hour', ts) AS h
           FROM typed WHERE ts IS NOT NULL AND NOT starts_with(value, '#')),
silent AS (SELECT node, h, h - to_hours(row_number() OVER (PARTITION BY node ORDER BY h)) AS run
           FROM nodes CROSS JOIN hours WHERE (node, h) NOT IN (SELECT (node, h) FROM active))
SELECT node, min(h) AS gap_start, count(*) AS gap_hours FROM silent GROUP BY node, run"""

REGISTRY_CHANGES = """WITH counts AS (
  SELECT snapshot_date AS d, domain, account_id, project_id, count(*) AS n FROM registry_snapshots GROUP BY ALL),
pairs AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM counts)),
keys AS (SELECT DISTINCT pairs.d, p, domain, account_id, project_id
         FROM pairs JOIN counts c ON c.d = pairs.d OR c.d = p WHERE p IS NOT NULL),
sides AS (SELECT k.*, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after FROM keys k
  LEFT JOIN counts b ON b.d = k.p AND (b.domain, b.account_id, b.project_id) IS NOT DISTINCT FROM (k.domain, k.account_id, k.project_id)
  LEFT JOIN counts a ON a.d = k.d AND (a.domain, a.account_id, a.project_id) IS NOT DISTINCT FROM (k.domain, k.account_id, k.project_id))
SELECT d AS snapshot_date, p AS previous_date, domain, account_id, project_id,
  CASE WHEN max(rows_after - rows_before) OVER w > 0 AND min(rows_after - rows_before) OVER w < 0 THEN 'reassigned'
       WHEN rows_after > rows_before THEN 'added' ELSE 'removed' END AS change, rows_before, rows_after
FROM sides WHERE rows_before <> rows_after WINDOW w AS (PARTITION BY d, domain)"""

BILLING_ACROSS_REGISTRY_CHANGES = _with(
    """, dates AS (SELECT DISTINCT snapshot_date FROM registry_snapshots),
dated AS (
  SELECT r.domain, r.region, r.bytes,
         coalesce((SELECT max(snapshot_date) FROM dates WHERE snapshot_date <= CAST(c.ts AS DATE)),
                  (SELECT min(snapshot_date) FROM dates)) AS snapshot_date
  FROM records r JOIN classified c USING (file_name, line_no)
)
SELECT d.domain, s.account_id, s.project_id, d.region, CAST(sum(d.bytes) AS BIGINT) AS bytes, count(*) AS requests
FROM dated d JOIN registry_snapshots s ON s.snapshot_date = d.snapshot_date AND s.domain = d.domain
GROUP BY ALL"""
)
CUSTOMER_LOG_DELIVERY = _with(
    """SELECT r.account_id, CAST(u.ts AS DATE) AS day, u.domain, u.file_name, u.line_no, u.value
FROM usable u JOIN (SELECT DISTINCT domain, account_id FROM domain_registry) r ON r.domain = u.domain"""
)
RENAMED_LOG_COPIES = """WITH requests AS (
  SELECT DISTINCT file_name, value FROM log_lines WHERE value <> '' AND NOT starts_with(value, '#')
), sizes AS (SELECT file_name, count(*) AS n FROM requests GROUP BY file_name)
SELECT a.file_name, b.file_name AS other_file, count(*) AS shared_requests, count(*) / any_value(s.n) AS share
FROM requests a JOIN requests b ON a.value = b.value AND a.file_name <> b.file_name
JOIN sizes s ON s.file_name = a.file_name
GROUP BY a.file_name, b.file_name HAVING count(*) >= 0.5 * any_value(s.n)"""

BY_QUERY: dict[str, str] = {
    "billing_across_registry_changes": BILLING_ACROSS_REGISTRY_CHANGES,
    "customer_log_delivery": CUSTOMER_LOG_DELIVERY,
    "renamed_log_copies": RENAMED_LOG_COPIES,
    "edge_log_gaps": EDGE_LOG_GAPS,
    "registry_changes": REGISTRY_CHANGES,
    "scan_access_logs": SCAN_ACCESS_LOGS,
    "scan_domain_registry": SCAN_DOMAIN_REGISTRY,
    "scan_country_map": SCAN_COUNTRY_MAP,
    "drop_comment_lines": DROP_COMMENT_LINES,
    "parse_log_fields": PARSE_LOG_FIELDS,
    "parse_event_time": PARSE_EVENT_TIME,
    "filter_billing_period": FILTER_BILLING_PERIOD,
    "extract_domain": EXTRACT_DOMAIN,
    "parse_bytes": PARSE_BYTES,
    "classify_log_lines": CLASSIFY_LOG_LINES,
    "ingest_access_logs": INGEST_ACCESS_LOGS,
    "usage_records": USAGE_RECORDS,
    "rejected_records": REJECTED_RECORDS,
    "project_registry": PROJECT_REGISTRY,
    "region_lookup": REGION_LOOKUP,
    "country_map_last_wins": COUNTRY_MAP_LAST_WINS,
    "idle_domains": IDLE_DOMAINS,
    "attach_domain_details": ATTACH_DOMAIN_DETAILS,
    "bandwidth_by_region": BANDWIDTH_BY_REGION,
    "requests_by_region": REQUESTS_BY_REGION,
    "dense_usage_by_domain": DENSE_USAGE_BY_DOMAIN,
    "zero_usage_rows": ZERO_USAGE_ROWS,
    "all_domain_usage": ALL_DOMAIN_USAGE,
    "sink_usage_summary": SINK_USAGE_SUMMARY,
    "bandwidth_events": BANDWIDTH_EVENTS,
    "request_count_events": REQUEST_COUNT_EVENTS,
    "event_envelope": EVENT_ENVELOPE,
    "billing_run_strict": BILLING_RUN_STRICT,
    "account_usage_by_region": ACCOUNT_USAGE_BY_REGION,
    "project_usage_totals": PROJECT_USAGE_TOTALS,
    "region_share_by_account": REGION_SHARE_BY_ACCOUNT,
    "usage_rollup_account_region": USAGE_ROLLUP_ACCOUNT_REGION,
    "period_reconciliation": PERIOD_RECONCILIATION,
    "unregistered_domain_traffic": UNREGISTERED_DOMAIN_TRAFFIC,
    "unmapped_country_codes": UNMAPPED_COUNTRY_CODES,
    "usage_by_country": USAGE_BY_COUNTRY,
    "registry_duplicates": REGISTRY_DUPLICATES,
    "registry_linked_groups": REGISTRY_LINKED_GROUPS,
    "billing_ledger_upsert": BILLING_LEDGER,
    "country_map_conflicts": COUNTRY_MAP_CONFLICTS,
    "top_domains_by_bytes": TOP_DOMAINS_BY_BYTES,
    "top_uris_by_domain": TOP_URIS_BY_DOMAIN,
    "top_referer_hosts_by_domain": TOP_REFERER_HOSTS_BY_DOMAIN,
    "status_class_mix": STATUS_CLASS_MIX,
    "bot_traffic_share": BOT_TRAFFIC_SHARE,
    "distinct_clients_by_domain": DISTINCT_CLIENTS_BY_DOMAIN,
    "response_size_histogram": RESPONSE_SIZE_HISTOGRAM,
    "repeated_request_lines": REPEATED_REQUEST_LINES,
    "latency_percentiles_by_pop": LATENCY_PERCENTILES_BY_POP,
    "daily_domain_usage": DAILY_DOMAIN_USAGE,
    "daily_usage_incremental_merge": DAILY_DOMAIN_USAGE,
    "hourly_region_usage": HOURLY_REGION_USAGE,
    "pop_hourly_usage": POP_HOURLY_USAGE,
    "burstable_95th_percentile": BURSTABLE_95TH_PERCENTILE,
    "peak_five_minute_bandwidth": PEAK_FIVE_MINUTE_BANDWIDTH,
    "rolling_7day_domain_usage": ROLLING_7DAY_DOMAIN_USAGE,
    "hourly_traffic_anomalies": HOURLY_TRAFFIC_ANOMALIES,
    "weekly_account_growth": WEEKLY_ACCOUNT_GROWTH,
    "first_seen_domains": FIRST_SEEN_DOMAINS,
    "daily_error_rate": DAILY_ERROR_RATE,
    "client_sessions": CLIENT_SESSIONS,
    "session_stats_by_domain": SESSION_STATS_BY_DOMAIN,
    "boundary_second_lines": BOUNDARY_SECOND_LINES,
    "file_arrival_lag": FILE_ARRIVAL_LAG,
    "late_lines_by_file": LATE_LINES_BY_FILE,
    "redelivered_files": REDELIVERED_FILES,
    "header_only_files": HEADER_ONLY_FILES,
    "files_with_fatal_lines": FILES_WITH_FATAL_LINES,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "late_usage_adjustments": LATE_USAGE_ADJUSTMENTS,
    "rejects_by_file_and_reason": REJECTS_BY_FILE_AND_REASON,
    "period_comparison": PERIOD_COMPARISON,
}
