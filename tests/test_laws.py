"""Laws that tie the reports together, checked over the stored tables."""

from collections import Counter

from pyspark.sql import functions as F

from logtally.plans import clients, corpus, stored_logs, text_streams, topic_logs, topic_streams


def by(rows, key, value):
    out = Counter()
    for r in rows:
        out[r[key]] += r[value]
    return dict(out)


def test_batch_and_window_reports_add_up_to_the_totals(spark, data_root):
    folder = str(data_root / "sf0.001")
    totals = {r.status_code: r.total_count for r in topic_streams.stream_status_totals(spark, folder).collect()}
    per_batch = topic_streams.batch_status_reports(spark, folder).collect()
    sliding = topic_streams.sliding_status_counts(spark, folder).collect()
    assert by(per_batch, "status_code", "count") == totals
    assert by(sliding, "status_code", "count") == {k: 3 * v for k, v in totals.items()}
    assert sum(totals.values()) == topic_logs.message_events(spark, folder).count()
    minutes = topic_streams.stream_minute_totals(spark, folder).agg(F.sum("total_count")).first()[0]
    assert minutes == sum(totals.values())


def test_word_streams_add_up_to_the_corpus(spark, data_root):
    folder = str(data_root / "sf0.001")
    corpus_counts = {r.word: r["count"] for r in corpus.corpus_word_count(spark, folder).collect()}
    live = text_streams.live_word_count(spark, folder).collect()
    assert by(live, "word", "count") == corpus_counts
    windows = text_streams.socket_windowed_word_count(spark, folder).collect()
    assert by(windows, "word", "count") == {w: 3 * c for w, c in corpus_counts.items()}
    # Once reported, a word stays in every later window through the last one.
    last = max(r.window_end for r in windows)
    first = {}
    for r in windows:
        first[r.word] = min(first.get(r.word, r.window_end), r.window_end)
    per_word = Counter(r.word for r in windows)
    assert all(per_word[w] == (last - f).total_seconds() // 10 + 1 for w, f in first.items())


def test_client_reports_agree(spark, data_root):
    folder = str(data_root / "sf0.001")
    events = stored_logs.log_events(spark, folder).count()
    activity = stored_logs.client_activity(spark, folder).collect()
    assert sum(r.hits for r in activity) == events
    first_seen = stored_logs.first_seen_clients_per_minute(spark, folder).collect()
    assert sum(r.new_clients for r in first_seen) == len(activity)
    located = stored_logs.locate_events(spark, folder).count()
    unlocated = stored_logs.unlocated_addresses(spark, folder).collect()
    assert located + sum(r.hits for r in unlocated) == events
    quality = stored_logs.log_file_quality(spark, folder).collect()
    assert sum(r.accepted for r in quality) == events
    assert sum(r.lines for r in quality) == spark.read.parquet(f"{folder}/log_files.parquet").count()
    live = clients.live_client_counts(spark, folder).orderBy(F.desc("batch_end")).first()
    state = clients.active_clients_stream(spark, folder).collect()
    assert (live.live_ips, live.live_hits) == (len(state), sum(r.hits for r in state))


def test_backfill_adds_both_sources_once(spark, data_root):
    folder = str(data_root / "sf0.001")
    merged = {tuple(r)[:5]: r.total_count for r in topic_streams.backfill_totals(spark, folder).collect()}
    files = {tuple(r)[:5]: r.total_count for r in stored_logs.log_reports_batch(spark, folder).collect()}
    topic = {tuple(r)[:5]: r.total_count for r in topic_streams.log_reports_stream(spark, folder).collect()}
    assert merged == {k: files.get(k, 0) + topic.get(k, 0) for k in set(files) | set(topic)}


def test_merging_archived_reports_twice_changes_nothing(spark, data_root):
    from logtally.session import job_dir
    from logtally.streaming import log_reports as lr
    folder = str(data_root / "sf0.001")
    rng = stored_logs.ranges(spark, folder)
    tables = topic_streams.replay_reports(spark, folder, "test-backfill", lr.total_reports(rng))
    lines = spark.read.parquet(f"{folder}/log_files.parquet").select("value")
    topic_streams.merge_file_reports(spark, lines, rng, tables, "files", job_dir(spark, "test-merge"))
    once = sorted(map(tuple, tables["status_totals"].totals().collect()))
    topic_streams.merge_file_reports(spark, lines, rng, tables, "files", job_dir(spark, "test-merge"))
    assert sorted(map(tuple, tables["status_totals"].totals().collect())) == once
