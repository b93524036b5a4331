"""Distinct-count estimates against exact counts, within their stated error."""

from pyspark.sql import functions as F

from logtally.functions.timekeys import epoch_minute
from logtally.operators import geo, words as wd
from logtally.plans import stored_logs, text_streams, topic_logs


def within_bounds(pairs):
    """At least 95% within 5%, and every one within 15% or 2, whichever is larger."""
    pairs = list(pairs)
    close = sum(1 for est, exact in pairs if abs(est - exact) <= 0.05 * exact)
    assert close >= 0.95 * len(pairs)
    assert all(abs(est - exact) <= max(0.15 * exact, 2) for est, exact in pairs)


def test_distinct_clients_per_minute(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = {r.epoch_minute: r.n for r in topic_logs.message_events(spark, folder)
             .groupBy(epoch_minute(F.col("ts")).alias("epoch_minute")).agg(F.countDistinct("ip").alias("n")).collect()}
    est = {r.epoch_minute: r.clients_est for r in topic_logs.approx_distinct_clients_per_minute(spark, folder).collect()}
    assert set(est) == set(exact)
    within_bounds((est[k], exact[k]) for k in exact)


def test_visitors_per_location(spark, data_root):
    folder = str(data_root / "sf0.01")
    located = geo.locate(stored_logs.file_events(spark, folder), stored_logs.ranges(spark, folder, check=False))
    exact = {(r.country, r.city): (r.hits, r.n) for r in located.groupBy("country", "city")
             .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("ip").alias("n")).collect()}
    est = {(r.country, r.city): (r.hits, r.visitors_est)
           for r in stored_logs.approx_distinct_clients_per_location(spark, folder).collect()}
    assert {k: v[0] for k, v in est.items()} == {k: v[0] for k, v in exact.items()}
    within_bounds((est[k][1], exact[k][1]) for k in exact)


def test_distinct_words_per_window(spark, data_root):
    folder = str(data_root / "sf0.01")
    w = wd.words(spark.read.parquet(f"{folder}/text_lines.parquet"), keep=["arrival_ts"])
    win = F.window("arrival_ts", "30 seconds", "10 seconds")
    exact = {r.e: (r.words, r.n) for r in w.groupBy(win.end.alias("e"))
             .agg(F.count(F.lit(1)).alias("words"), F.countDistinct("word").alias("n")).collect()}
    est = {r.window_end: (r.words, r.distinct_est)
           for r in text_streams.approx_distinct_words_per_window(spark, folder).collect()}
    assert {k: v[0] for k, v in est.items()} == {k: v[0] for k, v in exact.items()}
    within_bounds((est[k][1], exact[k][1]) for k in exact)
