"""The command-line entry drives the jobs end to end on small files."""

from __future__ import annotations

from brightwork.__main__ import run


def test_station_means_and_word_count(spark, scratch):
    # Invented readings and text.
    with open(f"{scratch}/obs.csv", "w") as fh:
        fh.write("S1,19910101,TMAX,100,,,E,\nS1,19910101,TMIN,-50,,,E,\n")
    run(["station-means", f"{scratch}/obs.csv", "--output", f"{scratch}/means"], spark)
    assert [r.value for r in spark.read.text(f"{scratch}/means/report").collect()] == ["S1, -50.0, 100.0"]
    with open(f"{scratch}/corpus.txt", "w") as fh:
        fh.write("a b a\n")
    run(["word-count", f"{scratch}/corpus.txt", "--output", f"{scratch}/words"], spark)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/words/report").collect()) == ["a\t2", "b\t1"]


def test_link_graph_then_rank(spark, scratch):
    # Invented two-page dump.
    with open(f"{scratch}/dump.txt", "w") as fh:
        fh.write('P:<html><div id="bodyContent"><a href="./Q.html"/></div></html>\n'
                 'Q:<html><div id="bodyContent"><a href="./P.html"/></div></html>\n')
    run(["link-graph", f"{scratch}/dump.txt", "--output", f"{scratch}/links"], spark)
    run(["rank", f"{scratch}/links/graph", "--output", f"{scratch}/ranks", "--iterations", "3"], spark)
    top = spark.read.parquet(f"{scratch}/ranks/top").orderBy("position").collect()
    assert [r.page for r in top] == ["P", "Q"]
    assert abs(top[0].rank - 0.5) < 1e-12


def test_train_then_score(spark, scratch):
    from tests.test_checklist_fixture import make_line

    # Invented checklist lines: presence in months 4-8.
    labeled = [make_line(p0=f"S{i}", p5=str(1 + i % 12), p26="3" if 4 <= 1 + i % 12 <= 8 else "0")
               for i in range(240)]
    unlabeled = [make_line(p0=f"S0{i}", p5=str(1 + i % 12), p26="?") for i in range(24)]
    with open(f"{scratch}/labeled.csv", "w") as fh:
        fh.write("\n".join(labeled) + "\n")
    with open(f"{scratch}/unlabeled.csv", "w") as fh:
        fh.write("\n".join(unlabeled) + "\n")
    run(["train", f"{scratch}/labeled.csv", "--model", f"{scratch}/model", "--output", f"{scratch}/train"], spark)
    metrics = spark.read.parquet(f"{scratch}/train/metrics").collect()[0]
    assert metrics.n_train + metrics.n_test == 240
    run(["score", f"{scratch}/unlabeled.csv", "--model", f"{scratch}/model", "--output", f"{scratch}/score"],
        spark)
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/score/lines").collect())
    assert len(lines) == 24 and all(line.startswith("S0") for line in lines)
    assert {line.split(",")[1] for line in lines} <= {"0", "1"}
    run(["presence-map", f"{scratch}/labeled.csv", "--unlabeled", f"{scratch}/unlabeled.csv", "--model", f"{scratch}/model",
         "--output", f"{scratch}/map"], spark)
    cells = spark.read.parquet(f"{scratch}/map").collect()
    assert sum(c.n_labeled for c in cells) == 240 and sum(c.n_reported for c in cells) == 100
    assert sum(c.n_unlabeled for c in cells) == 24
    assert sum(c.n_predicted for c in cells) == sum(line.endswith(",1") for line in lines)


def test_summary_upsert(spark, scratch):
    from brightwork.streaming import summary_store

    # Invented readings with load times.
    with open(f"{scratch}/obs.csv", "w") as fh:
        fh.write("S1,19910101,TMAX,100,,,E,\n")
    obs = spark.read.schema("station_id string, obs_date string, element string, value double, "
                            "m_flag string, q_flag string, s_flag string, obs_time string").csv(f"{scratch}/obs.csv")
    from pyspark.sql import functions as F
    obs.withColumn("loaded_at", F.lit("1991-01-02 10:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/p")
    run(["summary-upsert", f"{scratch}/p", "--store", f"{scratch}/store"], spark)
    run(["summary-upsert", f"{scratch}/p", "--store", f"{scratch}/store"], spark)
    rows = summary_store.stored_summary(spark, f"{scratch}/store").collect()
    assert [(r.station_id, r.n_tmax, r.mean_tmax) for r in rows] == [("S1", 1, 100.0)]


def test_bad_arguments_exit_before_spark(monkeypatch):
    import pytest
    from pyspark.sql import SparkSession

    import brightwork.__main__ as cli

    def no_session(*_args, **_kwargs):
        raise AssertionError("a Spark session was requested")

    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", no_session)
    for argv in (["--help"], ["rank"], ["no-such-job"]):
        with pytest.raises(SystemExit):
            cli.main(argv)
