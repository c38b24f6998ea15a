"""Physical plans: counting aggregates partially before its shuffle, nothing evaluates in
Python, scans read only the columns they need, and full rankings avoid a one-task window."""

from __future__ import annotations

from wordtally.plans import corpus_words as Q
from wordtally.plans import jobs, tokens
from wordtally.sources.corpus import Corpus


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_is_partial_and_jvm_only(spark, tables_small):
    corpus = Corpus.from_tables(spark, tables_small)
    for df in (Q.folded_counts(corpus), Q.exact_counts(corpus), Q.folded_file_counts(corpus)):
        plan = plan_of(df)
        assert "partial_count" in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_scan_reads_only_needed_columns(spark, tables_small):
    corpus = Corpus.from_tables(spark, tables_small)
    plan = plan_of(Q.folded_counts(corpus))
    text_scans = [ln for ln in plan.splitlines() if "text_lines.parquet" in ln]
    assert text_scans and all("ReadSchema: struct<file_id:bigint,line_no:bigint,value:string>" in ln for ln in text_scans)
    catalogue = [ln for ln in plan.splitlines() if "corpus_files.parquet" in ln]
    assert catalogue and all("n_bytes" not in ln.split("ReadSchema")[-1] for ln in catalogue)


def test_copies_are_removed_by_hash_not_sort(spark, tables_small):
    plan = plan_of(Corpus.from_tables(spark, tables_small).current_lines)
    assert "hashpartitioning(file_id" in plan
    assert "SortAggregate" not in plan.split("BroadcastExchange")[0]


def test_per_group_top_k_limits_before_the_shuffle(spark, tables_small):
    plan = plan_of(Q.top_words_per_language(spark, tables_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ranking_has_no_single_partition_window_over_words(spark, tables_small):
    ranked = Q.frequency_rank(spark, tables_small)
    plan = plan_of(ranked)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_documents_jobs_stay_in_jvm(spark, tables_tiny):
    for df in (tokens.documents_wordcount_exact(spark, tables_tiny), jobs.folded_report(
        spark.read.parquet(f"{tables_tiny}/documents.parquet"), "text"
    )):
        assert "EvalPython" not in plan_of(df)
