"""Check that broadcast, Bloom-filtered and shuffle joins of findings to documents return the same rows."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from emberlog.llm import columns
from emberlog.llm.columns import join_lookup, lookup, sparse_join
from emberlog.operators import joins
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_dicts


def rows_and_findings(spark):
    """Return a DataFrame with 2,000 join keys plus a null key, and a findings DataFrame with every 20th key."""
    df = spark.range(2001).select(
        "id", nullif("id", lit(2000)).cast("int").alias("number")
    )
    return df, spark.range(0, 2000, 20).select(
        col("id").alias("number"), (-col("id")).alias("finding")
    )


def expected_rows(how):
    rows = [
        {"id": row_id, "finding": None if row_id % 20 or row_id == 2000 else -row_id}
        for row_id in range(2001)
    ]
    return [row for row in rows if how == "left" or row["finding"] is not None]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_join_shuffles_few_unmatched_rows(spread, monkeypatch, how):
    shuffled_counts = []
    salted_join = joins.salted_join

    def salted_join_spy(facts_df, *args):
        shuffled_counts.append(facts_df.count())
        return salted_join(facts_df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    df, findings_df = rows_and_findings(spread)
    joined_df = sparse_join(df, lookup(findings_df, "number"), how)
    assert_same_rows(
        collect_dicts(joined_df.select("id", "finding")), expected_rows(how)
    )
    assert 100 <= sum(shuffled_counts) < 150


def test_sparse_join_falls_back_when_bloom_filter_would_saturate(spread, monkeypatch):
    monkeypatch.setattr(columns, "_MAX_BLOOM_BLOCKS", 1)
    df, findings_df = rows_and_findings(spread)
    joined_df = sparse_join(df, lookup(findings_df, "number"), "left")
    assert_same_rows(
        collect_dicts(joined_df.select("id", "finding")), expected_rows("left")
    )


@pytest.mark.parametrize("fixture", ["session", "spread"])
def test_join_lookup_preserves_columns_with_conflicting_names(request, fixture):
    df, findings_df = rows_and_findings(request.getfixturevalue(fixture))
    df = with_conflicting_columns(df, "_block", "_bits", "_salt", "entry")
    joined_df = join_lookup(df, col("number"), findings_df, "number")
    assert joined_df.columns == [*df.columns, "finding"]
    assert_same_rows(
        collect_dicts(joined_df.select("id", "finding")), expected_rows("left")
    )
    assert (
        join_lookup(df, col("number"), findings_df.limit(0), "number")
        .filter("finding IS NULL")
        .count()
        == 2001
    )
