"""Pair generation within groups, using tiles of bounded size instead of a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from cinetally.operators.sizes import bounded_task_count
from cinetally.operators.skew import balanced_join
from cinetally.storage.scratch import materialize

BLOCK_SIZE = 1024


def partner_lists(
    df: DataFrame,
    group_col: str,
    member_cols: Sequence[str],
    *,
    passive: str | None = None,
    largest: int | None = None,
    sizes: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return rows of a member ``a`` and its ``partners``, the members of its group that sort after it.

    A member is a struct of ``member_cols``, unique within its group; ``partners`` has one array per
    column. Members flagged in the ``passive`` column are not paired with each other, and groups with
    only passive members are skipped.

    A large group is hashed into blocks of about ``block_size`` members, and each pair of blocks forms a
    tile with its own partner lists. Tiles are distributed across the cluster, so no single task holds or
    processes a whole large group. To avoid counting the groups, pass ``largest``, the maximum group size, or
    ``sizes``, with ``size`` (an upper bound) and ``passives`` for each group that is large or has passive members.
    """
    members = df.selectExpr(
        group_col,
        f"struct({', '.join(member_cols)}) AS member",
        f"{passive or 'false'} AS is_passive",
    )
    # Use an explicit partition count, because tiles are small in the shuffle but large once exploded.
    num_partitions = bounded_task_count(df)
    if not passive and largest is not None and largest <= block_size:
        sorted_members = expr("sort_array(collect_list(member), false) AS lows")
        tiles = (
            members.repartition(num_partitions, group_col)
            .groupBy(group_col)
            .agg(sorted_members)
        )
        tiles = tiles.selectExpr(
            "*", "0 AS low", "0 AS high", "slice(lows, 1, 0) AS highs"
        )
    else:
        tiles = (
            _replicate_to_tiles(members, group_col, sizes, block_size)
            .repartition(num_partitions, group_col, "low", "high")
            .groupBy(group_col, "low", "high")
            .agg(
                expr(
                    "sort_array(collect_list(IF(block = low, member, NULL)), false) AS lows"
                ),
                expr(
                    "sort_array(collect_list(IF(block > low, member, NULL)), false) AS highs"
                ),
            )
        )
    # Within a block, the partners are a slice of a primitive array, which is far cheaper than filtering structs.
    partner_exprs = (
        f"IF(low = high, slice(all_{name}, 1, index), across.{name}) AS {name}"
        for name in member_cols
    )
    return (
        tiles.selectExpr("*", *(f"lows.{name} AS all_{name}" for name in member_cols))
        .selectExpr("*", "posexplode(concat(lows, highs)) AS (index, a)")
        .selectExpr(
            "*",
            "IF(low = high, NULL, filter(IF(index < size(lows), highs, lows), b -> b > a)) AS across",
        )
        .selectExpr(group_col, "a", f"struct({', '.join(partner_exprs)}) AS partners")
    )


def tiled_pairs(
    df: DataFrame,
    group_col: str,
    member_cols: Sequence[str],
    *,
    largest: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Explode ``partner_lists`` into rows with ``a`` < ``b``, for results that need the individual pairs."""
    return explode_partners(
        partner_lists(
            df, group_col, member_cols, largest=largest, block_size=block_size
        )
    ).select("a", "b")


def explode_partners(partners_df: DataFrame) -> DataFrame:
    """Explode ``partners`` into one row per partner, as the struct ``b``."""
    fields = partners_df.schema["partners"].dataType.names
    fields_sql = ", ".join(f"partners.{name}[index] AS {name}" for name in fields)
    indexed = partners_df.selectExpr(
        "*", f"posexplode(partners.{fields[0]}) AS (index, first_field)"
    )
    return indexed.selectExpr("*", f"struct({fields_sql}) AS b").drop(
        "partners", "index", "first_field"
    )


def _replicate_to_tiles(
    members: DataFrame, group_col: str, sizes: DataFrame | None, block_size: int
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every ``(low, high)`` tile that needs it."""
    if sizes is None:
        sizes = members.groupBy(group_col).agg(
            count("*").alias("size"), count_if("is_passive").alias("passives")
        )
    block_counts = sizes.filter(f"size > {block_size} OR passives > 0").selectExpr(
        group_col,
        f"ceil((size - passives) / {block_size}) AS active_blocks",
        f"ceil(passives / {block_size}) AS passive_blocks",
    )
    return (
        balanced_join(members, materialize(block_counts), group_col, "left")
        .fillna({"active_blocks": 1, "passive_blocks": 0})
        .filter("active_blocks > 0")
        .selectExpr(
            group_col,
            "member",
            """IF(is_passive, active_blocks, 0)
               + pmod(xxhash64(member), IF(is_passive, passive_blocks, active_blocks)) AS block""",
            "explode(sequence(0, active_blocks + IF(is_passive, 0, passive_blocks) - 1)) AS other",
        )
        .selectExpr(
            group_col,
            "member",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )
