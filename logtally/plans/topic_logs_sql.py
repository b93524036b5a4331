"""Message reports restated in SQL for DuckDB, over ``log_messages`` registered as a view.

Values are compared as raw bytes here, independently of the digests the Spark job uses.
"""

MESSAGE_DUPLICATES_SQL = """
WITH per_msg AS (
  SELECT topic, partition_id, msg_offset, count(*) AS copies,
         any_value(msg_key) AS msg_key, any_value(value) AS value
  FROM log_messages GROUP BY topic, partition_id, msg_offset
),
retries AS (
  SELECT topic, sum(n - 1) AS retried
  FROM (SELECT topic, partition_id, msg_key, value, count(*) AS n
        FROM per_msg WHERE value IS NOT NULL GROUP BY topic, partition_id, msg_key, value)
  GROUP BY topic
)
SELECT p.topic, CAST(sum(p.copies) AS BIGINT) AS rows, count(*) AS messages,
       CAST(sum(p.copies) - count(*) AS BIGINT) AS reread,
       CAST(coalesce(any_value(r.retried), 0) AS BIGINT) AS retried
FROM per_msg p LEFT JOIN retries r ON p.topic = r.topic
GROUP BY p.topic"""
