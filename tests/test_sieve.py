"""Test the key prefilter, which allows false positives but no false negatives."""

from fornada.operators import sieve as sieving
from tests.support import create_df, collect_sorted_rows


def test_prefilter_handles_nulls_duplicates_and_mixed_integer_types(spark):
    df = create_df(
        spark, "key bigint", [(None,), (7,), *((key,) for key in range(-500, 500))]
    )
    keys_df = create_df(spark, "key int", [(None,), (-3,), (7,), (7,), (900,)])
    assert collect_sorted_rows(sieving.prefilter_by_keys(df, keys_df, ["key"])) == [
        (None,),
        (-3,),
        (7,),
        (7,),
    ]


def test_undersized_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieving, "_WORDS", 2)
    keys_df = spark.range(0, 5_000, 50)
    candidates = collect_sorted_rows(
        sieving.prefilter_by_keys(spark.range(5_000), keys_df, ["id"])
    )
    assert set(collect_sorted_rows(keys_df)) < set(candidates) and len(
        candidates
    ) == len(set(candidates))
