"""Test that the Bloom filter on join keys has no false negatives and few false positives."""

from signyard.llm import joins


def test_loaded_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1 << 9)
    probed_df = joins.with_may_match(spark.range(103_000), spark.range(3_000), "id")
    candidates_df = probed_df.filter("may_match")
    assert probed_df.count() == 103_000
    assert candidates_df.filter("id < 3000").count() == 3_000
    assert candidates_df.filter("id >= 3000").count() < 2_500


def test_null_key_matches_only_if_present_in_filter(spark):
    df = spark.createDataFrame([(None,), ("a",)], "key string")
    assert joins.with_may_match(df, df, "key").filter("may_match").count() == 2
    assert (
        joins.with_may_match(df, df.limit(0), "key").filter("NOT may_match").count()
        == 2
    )
