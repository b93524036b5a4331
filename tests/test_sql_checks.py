"""The Spark jobs against their DuckDB restatements, over the stored tables."""

import duckdb
import pandas as pd
import pytest

from logtally.plans import stored_logs, stored_logs_sql as S, text_streams, text_streams_sql, topic_logs, topic_logs_sql

PAIRS = {
    "log_events": S.LOG_EVENTS_SQL, "log_rejects": S.LOG_REJECTS_SQL, "geo_ranges": S.GEO_RANGES_SQL,
    "locate_events": S.LOCATE_EVENTS_SQL, "client_activity": S.CLIENT_ACTIVITY_SQL,
    "status_minute_counts": S.STATUS_MINUTE_COUNTS_SQL,
    "distinct_clients_per_minute": S.DISTINCT_CLIENTS_PER_MINUTE_SQL,
    "first_seen_clients_per_minute": S.FIRST_SEEN_CLIENTS_PER_MINUTE_SQL, "top_clients": S.TOP_CLIENTS_SQL,
    "top_locations": S.TOP_LOCATIONS_SQL, "location_minute_counts": S.LOCATION_MINUTE_COUNTS_SQL,
    "unlocated_addresses": S.UNLOCATED_ADDRESSES_SQL, "log_file_quality": S.LOG_FILE_QUALITY_SQL,
    "log_reports_batch": S.LOG_REPORTS_BATCH_SQL, "error_rates_per_minute": S.ERROR_RATES_PER_MINUTE_SQL,
}
FUNCS = {name: getattr(stored_logs, name) for name in PAIRS}
PAIRS["message_duplicates"] = topic_logs_sql.MESSAGE_DUPLICATES_SQL
FUNCS["message_duplicates"] = topic_logs.message_duplicates
PAIRS["recoverable_token_count"] = text_streams_sql.RECOVERABLE_TOKEN_COUNT_SQL
FUNCS["recoverable_token_count"] = text_streams.recoverable_token_count


def normalised(df: pd.DataFrame):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    df = df.astype(object).where(df.notna(), None)
    return sorted(map(tuple, df.values.tolist()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_sql(spark, data_root, sf, name):
    folder = str(data_root / sf)
    con = duckdb.connect()
    for t in ("log_files", "log_messages", "text_lines", "geo_blocks", "geo_places"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.execute(PAIRS[name]).df()
    got = FUNCS[name](spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert normalised(got) == normalised(expected)
