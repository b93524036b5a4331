"""The stored-log reports restated in SQL for DuckDB, over tables registered as views
under their own names (``log_files``, ``geo_blocks``, ``geo_places``).

They are written independently of the Spark jobs — DuckDB's own regular expressions and
date arithmetic — so that comparing the two checks the parsing and the range join.
Java's character classes are spelled out: ``\\s`` is space, tab, line feed, vertical tab,
form feed and carriage return, and ``.`` excludes the Java line terminators.
"""

# Accepted log events: one row per accepted line of log_files, with the ten fields.
ACCEPTED_EVENTS_CTE = r"""
matched AS (
  SELECT file_name, line_no,
         regexp_extract(value,
           '^([0-9.]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] "([^ \t\n\x0B\f\r]+) (/[^ \t\n\x0B\f\r]*) HTTP/[^ \t\n\x0B\f\r]+" ([0-9]{3}) ([0-9]+) "([^"]+)" "([^"]+)"$',
           ['ip', 'client_identity', 'user_id', 'tm', 'method', 'path', 'st', 'sz', 'referrer', 'user_agent']) AS g
  FROM log_files
  WHERE regexp_full_match(value,
           '([0-9.]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) \[([^\n\r\x{85}\x{2028}\x{2029}]*)\] "([^ \t\n\x0B\f\r]+) (/[^ \t\n\x0B\f\r]*) HTTP/[^ \t\n\x0B\f\r]+" ([0-9]{3}) ([0-9]+) "([^"]+)" "([^"]+)"')
),
timed AS (
  SELECT *, regexp_extract(g.tm,
           '^([0-9]{1,2})/([A-Za-z]+)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) (Z|([+-])([0-9]{2}):?([0-9]{2}))$',
           ['d', 'mo', 'y', 'hh', 'mi', 'ss', 'z', 'sg', 'oh', 'om']) AS t
  FROM matched
),
numbered AS (
  SELECT *,
    TRY_CAST(t.d AS INTEGER) AS d, TRY_CAST(t.y AS INTEGER) AS y,
    TRY_CAST(t.hh AS INTEGER) AS hh, TRY_CAST(t.mi AS INTEGER) AS mi, TRY_CAST(t.ss AS INTEGER) AS ss,
    CASE lower(t.mo)
      WHEN 'jan' THEN 1 WHEN 'january' THEN 1 WHEN 'feb' THEN 2 WHEN 'february' THEN 2
      WHEN 'mar' THEN 3 WHEN 'march' THEN 3 WHEN 'apr' THEN 4 WHEN 'april' THEN 4
      WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'june' THEN 6 WHEN 'jul' THEN 7 WHEN 'july' THEN 7
      WHEN 'aug' THEN 8 WHEN 'august' THEN 8 WHEN 'sep' THEN 9 WHEN 'september' THEN 9
      WHEN 'oct' THEN 10 WHEN 'october' THEN 10 WHEN 'nov' THEN 11 WHEN 'november' THEN 11
      WHEN 'dec' THEN 12 WHEN 'december' THEN 12 END AS mo,
    CASE WHEN t.z = 'Z' THEN 0
         WHEN TRY_CAST(t.oh AS INTEGER) < 24 AND TRY_CAST(t.om AS INTEGER) < 60
         THEN (CASE WHEN t.sg = '-' THEN -1 ELSE 1 END)
              * (TRY_CAST(t.oh AS INTEGER) * 3600 + TRY_CAST(t.om AS INTEGER) * 60) END AS off,
    TRY_CAST(g.sz AS BIGINT) AS response_size
  FROM timed
),
valid AS (
  SELECT * FROM numbered
  WHERE mo IS NOT NULL AND off IS NOT NULL AND response_size IS NOT NULL
    AND hh < 24 AND mi < 60 AND ss < 60 AND d >= 1
    AND d <= CASE WHEN mo = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
                  WHEN mo IN (4, 6, 9, 11) THEN 30 ELSE 31 END
),
events AS (
  SELECT file_name, line_no, g.ip AS ip, g.client_identity AS client_identity, g.user_id AS user_id,
         make_timestamp(((make_date(y, mo, d) - DATE '1970-01-01') * 86400
                         + hh * 3600 + mi * 60 + ss - off) * 1000000) AS ts,
         g.method AS method, g.path AS path, CAST(g.st AS INTEGER) AS status_code,
         response_size, g.referrer AS referrer, g.user_agent AS user_agent
  FROM valid
)"""

# IPv4 ranges of geo_blocks with the place's names.
RANGES_CTE = r"""
cidr AS (
  SELECT network, place_id, lat, lon, accuracy_km,
         regexp_extract(network, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)/([0-9]+)$', ['a', 'b', 'c', 'd', 'n']) AS p
  FROM geo_blocks
),
cidr_ok AS (
  SELECT *, TRY_CAST(p.a AS BIGINT) * 16777216 + TRY_CAST(p.b AS BIGINT) * 65536
            + TRY_CAST(p.c AS BIGINT) * 256 + TRY_CAST(p.d AS BIGINT) AS num,
         CAST(2 AS BIGINT) ** (32 - TRY_CAST(p.n AS INTEGER)) AS size
  FROM cidr
  WHERE p.a <> '' AND TRY_CAST(p.a AS BIGINT) <= 255 AND TRY_CAST(p.b AS BIGINT) <= 255
    AND TRY_CAST(p.c AS BIGINT) <= 255 AND TRY_CAST(p.d AS BIGINT) <= 255
    AND TRY_CAST(p.n AS INTEGER) <= 32
),
ranges AS (
  SELECT b.network, CAST(b.num - b.num % b.size AS BIGINT) AS ip_start,
         CAST(b.num - b.num % b.size + b.size - 1 AS BIGINT) AS ip_end,
         pl.country_code AS country, pl.city_name AS city, b.lat, b.lon, b.accuracy_km
  FROM cidr_ok b LEFT JOIN geo_places pl ON b.place_id = pl.place_id
)"""

# Events with their address as a number when it is a valid dotted quad.
NUMBERED_EVENTS_CTE = r"""
ev_ip AS (
  SELECT *, regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', ['a', 'b', 'c', 'd']) AS q FROM events
),
ev_num AS (
  SELECT * EXCLUDE (q),
         CASE WHEN q.a <> '' AND TRY_CAST(q.a AS BIGINT) <= 255 AND TRY_CAST(q.b AS BIGINT) <= 255
                   AND TRY_CAST(q.c AS BIGINT) <= 255 AND TRY_CAST(q.d AS BIGINT) <= 255
              THEN TRY_CAST(q.a AS BIGINT) * 16777216 + TRY_CAST(q.b AS BIGINT) * 65536
                   + TRY_CAST(q.c AS BIGINT) * 256 + TRY_CAST(q.d AS BIGINT) END AS ip_number
  FROM ev_ip
),
located AS (
  SELECT e.*, coalesce(nullif(r.country, ''), 'US') AS country, coalesce(nullif(r.city, ''), '<empty>') AS city,
         r.lat, r.lon
  FROM ev_num e JOIN ranges r ON e.ip_number BETWEEN r.ip_start AND r.ip_end
)"""

_EVENTS = "WITH " + ACCEPTED_EVENTS_CTE
_LOCATED = "WITH " + ACCEPTED_EVENTS_CTE + "," + RANGES_CTE + "," + NUMBERED_EVENTS_CTE
_MINUTE = "CAST(epoch_us(ts) // 60000000 AS BIGINT)"

LOG_EVENTS_SQL = _EVENTS + "\nSELECT * FROM events"

LOG_REJECTS_SQL = _EVENTS + """
SELECT f.file_name, f.line_no, f.value FROM log_files f
ANTI JOIN events e ON f.file_name = e.file_name AND f.line_no = e.line_no"""

GEO_RANGES_SQL = "WITH " + RANGES_CTE + "\nSELECT * FROM ranges"

LOCATE_EVENTS_SQL = _LOCATED + "\nSELECT file_name, line_no, ip, ts, country, city, lat, lon FROM located"

CLIENT_ACTIVITY_SQL = _EVENTS + "\nSELECT ip, max(ts) AS last_seen, count(*) AS hits FROM events GROUP BY ip"

STATUS_MINUTE_COUNTS_SQL = _EVENTS + f"""
SELECT {_MINUTE} AS epoch_minute, status_code, count(*) AS hits FROM events GROUP BY ALL"""

DISTINCT_CLIENTS_PER_MINUTE_SQL = _EVENTS + f"""
SELECT {_MINUTE} AS epoch_minute, count(*) AS hits, count(DISTINCT ip) AS clients FROM events GROUP BY ALL"""

FIRST_SEEN_CLIENTS_PER_MINUTE_SQL = _EVENTS + """
SELECT CAST(epoch_us(first_ts) // 60000000 AS BIGINT) AS epoch_minute, count(*) AS new_clients
FROM (SELECT ip, min(ts) AS first_ts FROM events GROUP BY ip) GROUP BY ALL"""

TOP_CLIENTS_SQL = _EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits
FROM (SELECT ip, count(*) AS hits FROM events GROUP BY ip)
QUALIFY rank <= 10"""

TOP_LOCATIONS_SQL = _LOCATED + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, country, city) AS INTEGER) AS rank, country, city, hits
FROM (SELECT country, city, count(*) AS hits FROM located GROUP BY ALL)
QUALIFY rank <= 10"""

LOCATION_MINUTE_COUNTS_SQL = _LOCATED + f"""
SELECT country, city, {_MINUTE} AS epoch_minute, count(*) AS hits FROM located GROUP BY ALL"""

UNLOCATED_ADDRESSES_SQL = _LOCATED + """
SELECT ip, CASE WHEN ip_number IS NULL THEN 'not_ipv4' ELSE 'no_block' END AS reason, count(*) AS hits
FROM ev_num e
WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE e.ip_number BETWEEN r.ip_start AND r.ip_end)
GROUP BY ALL"""

LOG_FILE_QUALITY_SQL = _EVENTS + """
SELECT f.file_name, count(*) AS lines, count(e.line_no) AS accepted, count(*) - count(e.line_no) AS rejected,
       min(e.ts) AS first_ts, max(e.ts) AS last_ts
FROM log_files f LEFT JOIN events e ON f.file_name = e.file_name AND f.line_no = e.line_no
GROUP BY f.file_name"""

LOG_REPORTS_BATCH_SQL = _LOCATED + f"""
SELECT 'status' AS report, status_code, CAST(NULL AS BIGINT) AS epoch_minute, CAST(NULL AS VARCHAR) AS country,
       CAST(NULL AS VARCHAR) AS city, count(*) AS total_count FROM events GROUP BY status_code
UNION ALL
SELECT 'minute', NULL, {_MINUTE}, NULL, NULL, count(*) FROM events GROUP BY {_MINUTE}
UNION ALL
SELECT 'location', NULL, NULL, country, city, count(*) FROM located GROUP BY country, city"""


ERROR_RATES_PER_MINUTE_SQL = _EVENTS + f"""
SELECT {_MINUTE} AS epoch_minute, count(*) AS hits,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status_code BETWEEN 400 AND 599)) / count(*) AS error_share
FROM events GROUP BY ALL"""
