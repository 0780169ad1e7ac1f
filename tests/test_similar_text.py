"""Test the edit-distance join against a brute-force comparison of all query-candidate pairs."""

import random

import pytest

from heliovine.operators import similar_text
from heliovine.queries.places import suggest_place_matches
from tests.helpers import assert_same_rows, collect_rows


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return len(left + right) <= max_edits
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def brute_force_best_matches(queries, candidates, max_edits: int = 2) -> list[tuple]:
    def find_best_match(text: str) -> tuple:
        for edits in range(max_edits + 1):
            if matches := [
                c
                for c in candidates
                if is_within_edit_distance(text.lower(), c.lower(), edits)
            ]:
                return text, min(matches), edits
        return text, None, None

    return list(map(find_best_match, queries))


def join(spark, queries, candidates, max_edits: int = 2) -> list[tuple]:
    input_dfs = (
        spark.createDataFrame(list(texts), "string") for texts in (queries, candidates)
    )
    return collect_rows(similar_text.find_closest_texts(*input_dfs, max_edits))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_handles_short_empty_long_and_multibyte_strings(spark, max_edits):
    long_text = "abcdefg" * 3000
    queries = [
        "",
        "a",
        "ABC",
        "🍷🍷x",
        "ÉTANG",
        "abdc",
        "zzzzzz",
        long_text + "x",
        "x" + long_text + "xx",
    ]
    candidates = ["b", "abc", "Abc", "🍷x", "étang", "abcd", long_text]
    expected = brute_force_best_matches(queries, candidates, max_edits)
    assert_same_rows(join(spark, queries, candidates, max_edits), expected)


def test_splitting_oversized_groups_preserves_all_matches(either_way, monkeypatch):
    monkeypatch.setattr(similar_text, "GROUP_COMPARISONS", 30)
    rng = random.Random(5)

    def generate_names(n: int) -> set[str]:
        stems = ("".join(rng.choices("abcde", k=rng.randint(4, 9))) for _ in range(n))
        return {
            stem + rng.choice([",Aria", ",Aria", ",Arya", ",ria"]) for stem in stems
        }

    queries = generate_names(150)
    candidates = generate_names(300)
    expected = brute_force_best_matches(queries, candidates)
    assert {edits for _, _, edits in expected} >= {1, 2, None}
    assert_same_rows(join(either_way, queries, candidates), expected)


def test_matching_is_case_insensitive_under_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = join(spark, ["ÅLIVIRI,Italy"], ["åliviri,italy"])
    finally:
        locale.setDefault(original_locale)
    assert actual == [("ÅLIVIRI,Italy", "åliviri,italy", 0)]


def test_short_names_from_large_alphabet_join_one_candidate_per_key(spark, monkeypatch):
    rng = random.Random(2)
    original_pair_fn = similar_text._pair_with_firsts
    pair_dfs = []
    alphabet = [chr(0x4E00 + index) for index in range(900)]

    def generate_names(n: int, lengths: list[int]) -> set[str]:
        return {
            "".join(rng.choices(alphabet, k=rng.choice(lengths))) + ",C"
            for _ in range(n)
        }

    def pair_spy(members, max_edits):
        pair_dfs.append(original_pair_fn(members, max_edits))
        return pair_dfs[-1]

    monkeypatch.setattr(similar_text, "_pair_with_firsts", pair_spy)
    candidates = generate_names(400, [2])
    queries = generate_names(300, [1, 2, 2, 3, 4]) | set(sorted(candidates)[::40])
    assert_same_rows(
        join(spark, queries, candidates), brute_force_best_matches(queries, candidates)
    )
    assert pair_dfs
    for pair_df in pair_dfs:
        group_candidates = collect_rows(pair_df.select("group", "closest").distinct())
        assert len(group_candidates) == len(dict(group_candidates))
