"""An exact edit-distance join that avoids an all-pairs comparison.

If a candidate is split into ``max_edits + 1`` segments, at least one must appear unchanged in a
matching query, near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments
therefore act as blocking keys: only texts that share one are grouped and compared.

Common segments, such as a country name, produce oversized groups. These are not compared directly.
The shared segment is removed from each member, which keeps similar texts similar, and the remainder
is segmented again until every group is either small or too short to split. Candidates in a group
that is too short to split differ only in their remaining characters, so a query only needs to be
compared with the first candidate for each pattern in which those characters can match its own.
"""

from functools import reduce

from pyspark.sql import DataFrame

from heliovine.functions.text import lower_case
from heliovine.operators.columns import aliased_exprs, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join, total_bytes_expr
from heliovine.sources.scratch import checkpoint, checkpoint_and_aggregate

# Compare a group directly if that takes at most this many distance computations.
GROUP_COMPARISONS = 20_000


def find_closest_texts(
    queries: DataFrame, candidates: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each query ``text`` with its ``closest`` candidate and their distance in ``edits``.

    Both tables must have a single column of distinct strings. Matching is case-insensitive, and
    ties go to the first candidate in code point order. ``closest`` and ``edits`` are null if no
    candidate is within ``max_edits``.
    """
    queries = checkpoint(queries.toDF("text"))
    candidates = candidates.toDF("text")

    # Each initial group holds candidates of one length and queries within max_edits of that length.
    lowered = lower_case("text")
    length = f"length({lowered})"
    candidate_lengths = f"explode(sequence(greatest({length} - {max_edits}, 0), {length} + {max_edits}))"
    members = queries.selectExpr(
        "text", "true AS is_query", f"{candidate_lengths} AS length"
    )
    members = members.union(candidates.selectExpr("text", "false", length))
    members = with_columns(members, group="xxhash64(length)", rest=lowered)

    pairs = []
    while members is not None:
        small_groups, large_by_status = _split_by_size(
            _regroup_by_segment(members, max_edits), max_edits
        )
        pairs.append(
            _select_queries(small_groups).join(
                _select_candidates(small_groups), "group"
            )
        )
        if "too short to cut" in large_by_status:
            pairs.append(
                _pair_with_firsts(large_by_status["too short to cut"], max_edits)
            )
        members = large_by_status.get("cut")

    edits = f"levenshtein(asked, offered, {max_edits})"
    matches = with_columns(reduce(DataFrame.unionByName, pairs), edits=edits).filter(
        "edits >= 0"
    )
    best_matches = aggregate_by(matches, ["text"], best="min(struct(edits, closest))")
    return queries.join(best_matches, "text", "left").select(
        "text", "best.closest", "best.edits"
    )


def _regroup_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one subgroup per possible segment, and remove it from ``rest``."""
    n_segments = max_edits + 1
    # At least one unchanged segment has no more edits on either side than it has segments there.
    # Candidates are split at fixed positions, and queries at every shift those edits could cause.
    segments = with_columns(
        with_columns(members, piece=f"explode(sequence(0, {max_edits}))"),
        home=f"int(length * piece div {n_segments})",
        width=f"int(length * (piece + 1) div {n_segments} - length * piece div {n_segments})",
        surplus="length(rest) - length",
        before="if(is_query, piece, 0)",
        after=f"if(is_query, {max_edits} - piece, 0)",
    )
    min_start = "greatest(home - before, home + surplus - after, 0)"
    max_start = "least(home + before, home + surplus + after, length(rest) - width)"
    starts = f"explode(if({min_start} <= {max_start}, sequence({min_start}, {max_start}), NULL))"
    subgroup_exprs = aliased_exprs(
        length="length - width",
        group="xxhash64(group, piece, substr(rest, start + 1, width))",
        rest="concat(left(rest, start), substr(rest, start + width + 1))",
    )
    return with_columns(segments, start=starts).selectExpr(
        "text", "is_query", *subgroup_exprs
    )


def _split_by_size(
    members: DataFrame, max_edits: int
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the members of groups small enough to compare, and the rest keyed by group status."""
    members = checkpoint(members)
    comparisons = "double(count_if(is_query)) * count_if(NOT is_query)"
    status_expr = f"""CASE
        WHEN {comparisons} > {GROUP_COMPARISONS}
            THEN if(min(length) > {max_edits}, 'cut', 'too short to cut')
        WHEN {comparisons} = 0 AND count(*) > {GROUP_COMPARISONS} THEN 'nothing to compare'
    END"""
    large_groups = aggregate_by(members, ["group"], fate=status_expr).filter(
        "fate IS NOT NULL"
    )
    large_groups, stats = checkpoint_and_aggregate(
        large_groups, n_bytes=total_bytes_expr(large_groups), fates="collect_set(fate)"
    )
    tagged = lookup_join(
        members,
        Sized(large_groups, stats["n_bytes"]),
        ["group"],
        "left",
        unshuffled=True,
    )
    large_by_status = {
        status: tagged.filter(f"fate = '{status}'").drop("fate")
        for status in stats["fates"]
    }
    return tagged.filter("fate IS NULL"), large_by_status


def _pair_with_firsts(members: DataFrame, max_edits: int) -> DataFrame:
    """Pair each query with one candidate per subgroup, regardless of group size.

    Each remaining character of a candidate either matches a query character or is edited, in which
    case its value is irrelevant. A subgroup therefore treats each position as a fixed character or
    a wildcard, and its first candidate is as close as any other that matches that pattern.
    """
    for index in range(max_edits):
        candidate_char = f"array(substr(rest, {index + 1}, 1))"
        match_chars = (
            f"if(is_query, regexp_extract_all(rest, '(?s).', 0), {candidate_char})"
        )
        exploded = with_columns(
            members, fixed=f"explode(array_union({match_chars}, array('')))"
        )
        members = with_columns(exploded, group="xxhash64(group, length(fixed), fixed)")
    first_candidates = aggregate_by(
        members.filter("NOT is_query"), ["group", "is_query"], text="min(text)"
    )
    return lookup_join(
        _select_queries(members), _select_candidates(first_candidates), ["group"]
    )


def _select_queries(members: DataFrame) -> DataFrame:
    return members.filter("is_query").selectExpr(
        "group", "text", f"{lower_case('text')} AS asked"
    )


def _select_candidates(members: DataFrame) -> DataFrame:
    candidate_exprs = aliased_exprs(closest="text", offered=lower_case("text"))
    return members.filter("NOT is_query").selectExpr("group", *candidate_exprs)
