"""brightwork: batch analytics jobs on Spark DataFrames.

Four families of jobs share one package:

* climate  -- per-station and per-station-year temperature means from daily
  weather readings, with mergeable partial summaries and text reports;
* text     -- token frequencies over large plain-text corpora;
* links    -- page dump -> link graph -> PageRank -> top pages;
* forest   -- cleaning wide bird-checklist CSV lines into features, training a
  random-forest presence classifier and scoring new checklists.

Every operator is a plain function from DataFrames to DataFrames, so Catalyst
sees the whole plan.  Readers and writers live in :mod:`brightwork.sources`,
scalar column helpers in :mod:`brightwork.functions`, the data operators in
:mod:`brightwork.operators`, end-to-end jobs in :mod:`brightwork.plans` and
incremental and streaming variants in :mod:`brightwork.streaming`.
"""

__version__ = "0.1.0"
