"""Tests for candidate pruning in fuzzy matching within edit distance 1."""

from fornada.operators import near_match
from tests.support import capture_input_rows, create_df, collect_sorted_rows


def test_computes_signatures_only_for_similar_candidates(
    spark, as_if_large, monkeypatch
):
    name = "pão de ló"
    positions = range(len(name) + 1)
    edits = [("x", 0), ("x", 1), ("", 1)]
    typos = {
        name[:i] + inserted + name[i + num_deleted :]
        for i in positions
        for inserted, num_deleted in edits
    } - {name}
    dissimilar_candidates = [(number, f"broa {number}") for number in range(1000, 1200)]
    signature_inputs = capture_input_rows(monkeypatch, near_match, "_signatures")
    matches_df = near_match.nearest_within_one_edit(
        create_df(spark, "text string", [(typo,) for typo in typos]),
        create_df(spark, "id bigint, text string", [(1, name), *dissimilar_candidates]),
    )
    assert collect_sorted_rows(matches_df) == sorted((typo, 1, 1) for typo in typos)
    assert [row["text"] for row in signature_inputs[0]] == [name]
