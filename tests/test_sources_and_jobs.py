"""Sources by name, message layouts, and the command-line batch jobs."""

import pytest

from logtally import jobs
from logtally.sinks.records import read_word_counts


def test_word_count_job_writes_records(spark, tmp_path):
    src = tmp_path / "corpus.txt"
    src.write_text("To be or not to be.\nThat is the question.\n\n")
    out = str(tmp_path / "out")
    jobs.main(["word-count", str(src), out])
    text = sorted(line for f in (tmp_path / "out").glob("part-*") for line in f.read_text().splitlines())
    assert text == ["WordCount(be,2)", "WordCount(is,1)", "WordCount(not,1)", "WordCount(or,1)",
                    "WordCount(question,1)", "WordCount(that,1)", "WordCount(to,2)"]
    assert dict((r.word, r["count"]) for r in read_word_counts(spark, out).collect())["be"] == 2


def test_log_reports_job_writes_three_folders(spark, tmp_path, data_root):
    line = ('95.22.50.11 - - [09/Sep/2013:16:36:44 -0700] "GET /test.php HTTP/1.1" 200 1832 "-" "agent"')
    src = tmp_path / "access.log"
    src.write_text(line + "\n" + line.replace(" 200 ", " 404 ") + "\nnot a log line\n")
    out = tmp_path / "reports"
    jobs.main(["log-reports", str(src), str(data_root / "sf0.001"), str(out)])

    def lines(name):
        return sorted(l for f in (out / name).glob("part-*") for l in f.read_text().splitlines())
    assert lines("status_counts") == ["StatusCount(200,1)", "StatusCount(404,1)"]
    assert lines("volume_counts") == ["LogVolume(22979496,2)"]
    assert lines("country_counts") == []


def test_settings_of_streaming_jobs():
    found = jobs.arguments(["trending-words", "feed.example", "9999", "/state", "--window", "60", "--slide", "20", "--top", "3",
                            "--stop-words", "and", "or"])
    assert (found.port, found.batch, found.window, found.slide, found.top, found.stop_words) == (9999, 5, 60, 20, 3, ["and", "or"])
    assert jobs.arguments(["active-clients", "kafka", "/state", "--expiry", "600", "--batch", "10"]).expiry == 600
    assert jobs.arguments(["recoverable-token-count", "feed.example", "9999", "/state"]).batch == 1
