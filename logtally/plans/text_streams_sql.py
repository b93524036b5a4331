"""Token journals restated in SQL for DuckDB, over ``text_lines`` registered as a view."""

# Space-separated raw tokens per one-second batch of arrival: trailing empty tokens are
# dropped, so an empty line gives one empty token and a line of spaces none.
RECOVERABLE_TOKEN_COUNT_SQL = """
WITH lines AS (
  SELECT make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 1000000 + 1000000) AS batch_end,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM text_lines
)
SELECT batch_end, token, count(*) AS count
FROM (SELECT batch_end, unnest(tokens) AS token FROM lines)
GROUP BY batch_end, token"""
