"""Statistics over pairs of members (derms or attributes) that meet in a group.

A group is an image, an (image, attribute) or an evaluation; its members are
the derms or attributes present in it, at most one row per member. Pair
statistics are computed without emitting member pairs as rows:

1. each group's members are collected into a map ``index -> value`` (partial
   aggregation bounds a group by the member count);
2. the map is exploded once per present member ``a``, so a group yields as
   many rows as it has members;
3. rows are aggregated by ``a`` with one conditional count per partner index
   ``b`` and statistic, so every pair contributes inside the aggregation
   buffers of the map-side partial aggregate.

Members are a registry-sized, collected list (derms, attributes). Partner
indexes are processed in blocks, so any member count works: more members
means more passes, never a cap.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.sql_text import map_of, quote
from dermatrix.session import ensure_checkpoint_dir

# A pair test is SQL text over the placeholders {a} and {b}, the two
# members' values, such as "{a} = {b}".
PairTest = str

# Partner indexes per aggregation pass.
PARTNER_BLOCK = 64


def _member_index(members: Sequence[str], col: str) -> Column:
    return F.expr(f"try_element_at({map_of({m: i for i, m in enumerate(members)})}, `{col}`)")


def _member_name(members: Sequence[str], index_col: str) -> Column:
    names = ", ".join(quote(m) for m in members)
    return F.expr(f"try_element_at(array({names}), {index_col} + 1)")


def _pair_fields(b: int, tests: Mapping[str, PairTest]) -> str:
    return ", ".join([f"'b', {b}", f"'together', t_{b}"] + [f"'{n}', s_{n}_{b}" for n in tests])


def grouped_members(items: DataFrame, group_cols: Sequence[str], member_col: str, value_col: str,
                    members: Sequence[str]) -> DataFrame:
    """Per group: ``m``, a map from member index to value. One row per (group, member) expected."""
    idx = _member_index(members, member_col)
    rows = items.select(*group_cols, idx.alias("_idx"), F.col(value_col).alias("_value")).where(F.col("_idx").isNotNull())
    return rows.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("_idx", "_value"))).alias("m")
    )


def checkpointed_members(items: DataFrame, group_cols: Sequence[str], member_col: str, value_col: str,
                         members: Sequence[str]) -> DataFrame:
    """grouped_members over the sorted member list, checkpointed for the passes that read it."""
    grouped = grouped_members(items, group_cols, member_col, value_col, sorted(set(members)))
    ensure_checkpoint_dir(grouped.sparkSession)
    return grouped.checkpoint(eager=True)


def pair_statistics(
    items: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    value_col: str,
    members: Sequence[str],
    tests: Mapping[str, PairTest],
    keep: Sequence[str] = (),
    grouped: DataFrame | None = None,
) -> DataFrame:
    """Counts over unordered member pairs (memberA sorts first) that meet in a group.

    ``together`` counts groups holding both members; every entry of
    ``tests`` adds a count of those groups where ``test(valueA, valueB)`` is
    true. ``keep`` names group columns kept as keys of the result (for
    example the attribute of an (image, attribute) group). Pairs that never
    meet give no row.
    """
    members = sorted(set(members))
    if len(members) < 2:
        schema = ", ".join([f"`{k}` {items.schema[k].dataType.simpleString()}" for k in keep] + ["memberA string", "memberB string", "together long"]
                           + [f"`{t}` long" for t in tests])
        return items.sparkSession.createDataFrame([], schema)
    if grouped is None:
        grouped = checkpointed_members(items, group_cols, member_col, value_col, members)
    exploded = grouped.select(*keep, F.explode("m").alias("a", "va"), "m")
    parts = []
    for start in range(0, len(members), PARTNER_BLOCK):
        partners = range(max(start, 1), min(start + PARTNER_BLOCK, len(members)))
        if not partners:
            continue
        aggs = []
        for b in partners:
            meets = f"a < {b} AND map_contains_key(m, {b})"
            vb = f"try_element_at(m, {b})"
            aggs.append(f"count_if({meets}) AS t_{b}")
            for name, test in tests.items():
                aggs.append(f"count_if({meets} AND ({test.format(a='va', b=vb)})) AS s_{name}_{b}")
        per_a = exploded.where(F.col("a") < F.lit(partners[-1])).groupBy(*keep, "a").agg(*[F.expr(x) for x in aggs])
        cells = F.expr("array(" + ", ".join(f"named_struct({_pair_fields(b, tests)})" for b in partners) + ")")
        part = per_a.select(*keep, "a", F.explode(cells).alias("p")).where(F.col("p.together") > 0)
        parts.append(
            part.select(
                *keep,
                _member_name(members, "a").alias("memberA"),
                _member_name(members, "p.b").alias("memberB"),
                F.col("p.together").alias("together"),
                *[F.col(f"p.{name}").alias(name) for name in tests],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def partner_counts_by_value(
    items: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    value_col: str,
    members: Sequence[str],
    grouped: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For each member A, value c and other member B: groups where A has value c and B is present.

    Columns: keep, memberA, value, memberB, groups. Rows with groups = 0 are left out.
    """
    members = sorted(set(members))
    if len(members) < 2:
        kept = "".join(f"`{k}` {items.schema[k].dataType.simpleString()}, " for k in keep)
        return items.sparkSession.createDataFrame([], kept + "memberA string, value string, memberB string, groups long")
    if grouped is None:
        grouped = checkpointed_members(items, group_cols, member_col, value_col, members)
    exploded = grouped.select(*keep, F.explode("m").alias("a", "va"), "m")
    parts = []
    for start in range(0, len(members), PARTNER_BLOCK):
        partners = range(start, min(start + PARTNER_BLOCK, len(members)))
        aggs = [F.expr(f"count_if(a != {b} AND map_contains_key(m, {b})) AS g_{b}") for b in partners]
        per = exploded.groupBy(*keep, "a", "va").agg(*aggs)
        cells = F.expr("array(" + ", ".join(f"named_struct('b', {b}, 'groups', g_{b})" for b in partners) + ")")
        part = per.select(*keep, "a", "va", F.explode(cells).alias("p")).where(F.col("p.groups") > 0)
        parts.append(
            part.select(
                *keep,
                _member_name(members, "a").alias("memberA"),
                F.col("va").alias("value"),
                _member_name(members, "p.b").alias("memberB"),
                F.col("p.groups").alias("groups"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
