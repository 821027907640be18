import tempfile

from tidings import cli


def test_list(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "keyword_sentiment_summary" in names and len(names) == len(cli.jobs())


def test_run_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/summary"
    assert cli.main(["run", "lexicon_word_scores", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
