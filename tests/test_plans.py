"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from brightwork.operators import checklists, climate, links, pagerank, wordcount
from brightwork.session import cut_lineage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_climate_filters_reach_the_scan_and_aggregate_is_partial(spark, mid_dir):
    obs = spark.read.parquet(f"{mid_dir}/weather_obs.parquet")
    plan = _plan(climate.station_means(obs))
    assert "PushedFilters: [IsNotNull(obs_date), IsNotNull(value), In(element, [TMAX,TMIN])]" in plan
    assert "partial_avg" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    # Only the four read columns are scanned.
    assert "ReadSchema: struct<station_id:string,obs_date:string,element:string,value:double>" in plan


def test_word_count_pre_aggregates(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/corpus_lines.parquet")
    plan = _plan(wordcount.word_count(lines))
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_not_a_global_sort(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/corpus_lines.parquet")
    plan = _plan(wordcount.top_words(wordcount.word_count(lines), 100))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_checklist_lines_split_once(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/checklists_labeled.parquet").select("line_id", "line")
    plan = _optimized(checklists.clean_checklists(checklists.checklist_fields(lines)))
    assert plan.count("split(") == 1


def test_pagerank_round_shuffles_shares_not_edges(spark):
    graph = spark.createDataFrame([("a", ["b", "c"]), ("b", ["c"]), ("c", []), ("d", ["a"])],
                                  "page string, links array<string>")
    nodes, edges = links.graph_nodes(graph), links.graph_edges(graph)
    ranks = pagerank.pagerank(nodes, edges, 1, partitions=8)
    salted = cut_lineage(pagerank.salt_edges(edges, nodes, 1).repartition(8, "src", "salt"),
                         keep_partitioning=True)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(pagerank.pagerank_step(salted, ranks, 4, edges_per_task=1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert any("hashpartitioning(dst" in line for line in exchanges)
    assert any("hashpartitioning(src" in line and "salt" in line for line in exchanges)
    assert "Subquery" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    # The salted edges themselves are never exchanged.
    edge_scan = [line for line in plan.split("\n") if "Scan ExistingRDD[src" in line and "dst" in line]
    assert edge_scan


def test_hot_source_is_sliced(spark):
    hot = [("hot", [f"t{i}" for i in range(100)]), ("cold", ["hot"])]
    graph = spark.createDataFrame(hot, "page string, links array<string>")
    salted = pagerank.salt_edges(links.graph_edges(graph), links.graph_nodes(graph), 10)
    per_slice = {r.salt: r["count"] for r in salted.where("src = 'hot'").groupBy("salt").count().collect()}
    assert len(per_slice) == 10
    assert sum(per_slice.values()) == 100
    assert salted.where("src = 'cold'").select("salt").distinct().count() == 1


def test_python_runs_only_in_the_page_parser(spark):
    lines = spark.createDataFrame([(1, "A:<html/>")], "line_id bigint, line string")
    parsed = links.parse_pages(links.article_pages(links.split_dump_lines(lines)))
    plan = _plan(links.page_links(links.page_hrefs(parsed)))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan


def test_pagerank_round_without_hot_sources_shuffles_once(spark):
    graph = spark.createDataFrame([("a", ["b", "c"]), ("b", ["c"]), ("c", []), ("d", ["a"])],
                                  "page string, links array<string>")
    nodes, edges = links.graph_nodes(graph), links.graph_edges(graph)
    ranks = pagerank.pagerank(nodes, edges, 1, partitions=8)
    by_src = cut_lineage(edges.repartition(8, "src"), keep_partitioning=True)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(pagerank.pagerank_step(by_src, ranks, 4))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(dst" in plan
