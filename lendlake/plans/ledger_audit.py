"""Referential integrity audits for the loan ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.graphs import connected_components, find_terminal_nodes
from lendlake.operators.joins import flag_presence, lookup_join
from lendlake.operators.sets import union_all
from lendlake.session import checkpoint_as_table


def count_orphan_keys(
    accounts: DataFrame,
    collateral: DataFrame,
    txns: DataFrame,
    codes: DataFrame,
    postings: DataFrame,
    batches: DataFrame,
) -> DataFrame:
    """Count orphan foreign keys, which the fact jobs silently drop or join to nulls."""
    reversed_by = F.nullif("reversal_transrefno", F.lit(0))
    item_key = F.col("collateral_id").cast("string")
    return union_all(
        [
            _check_foreign_key("txn_account", txns, "acctrefno", accounts, "acctrefno"),
            _check_foreign_key(
                "txn_code", txns, "transaction_code", codes, "transaction_code"
            ),
            _check_foreign_key("txn_batch", txns, "batch_no", batches, "batch_no"),
            _check_foreign_key("txn_item", txns, "userdef04", collateral, item_key),
            _check_foreign_key("txn_reversal", txns, reversed_by, txns, "transrefno"),
            _check_foreign_key(
                "posting_txn", postings, "transrefno", txns, "transrefno"
            ),
            _check_foreign_key(
                "link_account", collateral, "acctrefno", accounts, "acctrefno"
            ),
        ]
    )


def _check_foreign_key(
    check_name: str,
    child: DataFrame,
    foreign_key: Column | str,
    parent: DataFrame,
    parent_key: Column | str,
) -> DataFrame:
    key_counts = (
        child.select(foreign_key).toDF("value").dropna().groupBy("value").count()
    )
    flagged = flag_presence(
        key_counts, parent.select(parent_key).toDF("value"), ["value"], "found"
    )
    is_orphan = ~F.col("found")
    return flagged.agg(
        F.lit(check_name).alias("check_name"),
        F.zeroifnull(F.sum("count")).alias("checked_rows"),
        F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def resolve_reversal_chains(txns: DataFrame) -> DataFrame:
    """Trace each reversed transaction to the end of its reversal chain.

    The outcome is ``'ended'`` if the chain reaches an unreversed transaction, ``'broken'`` if it
    references one missing from the ledger, or ``'cycle'``. A transaction is in effect after an
    even number of reversals.
    """
    edges = txns.filter(F.col("reversal_transrefno") != 0).select(
        F.col("transrefno").alias("node"), F.col("reversal_transrefno").alias("next")
    )
    txn_ids = txns.select(F.col("transrefno").alias("final_transrefno"))
    chains = find_terminal_nodes(edges).join(
        txn_ids, F.col("end") == F.col("final_transrefno"), "left"
    )
    is_resolved = F.col("final_transrefno").isNotNull()
    outcome = (
        F.when(is_resolved, "ended")
        .when(F.col("end").isNull(), "cycle")
        .otherwise("broken")
    )
    return chains.select(
        F.col("node").alias("transrefno"),
        outcome.alias("outcome"),
        "final_transrefno",
        F.when(is_resolved, F.col("hops")).alias("hops"),
        F.when(is_resolved, F.col("hops") % 2 == 0).alias("in_effect"),
    )


def group_linked_accounts(accounts: DataFrame, collateral: DataFrame) -> DataFrame:
    """Group accounts connected by shared items. The item fact duplicates revenue within a group.

    Edges link each of an item's accounts to its lowest account ID, avoiding all-pairs edges.
    """
    account_ids = accounts.select("acctrefno")
    links = collateral.select("collateral_id", "acctrefno").join(
        account_ids, "acctrefno"
    )
    items = checkpoint_as_table(
        links.groupBy("collateral_id").agg(
            F.min("acctrefno").alias("first"), F.max("acctrefno").alias("last")
        )
    )
    shared_links = links.join(
        items.filter(F.col("first") != F.col("last")), "collateral_id"
    )
    edges = shared_links.select(
        F.col("first").alias("a"), F.col("acctrefno").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "acctrefno")

    item_counts = items.groupBy(F.col("first").alias("acctrefno")).agg(
        F.count("*").alias("items")
    )
    members = checkpoint_as_table(
        account_ids.join(components, "acctrefno", "left")
        .join(item_counts, "acctrefno", "left")
        .withColumn("component", F.coalesce("component", "acctrefno"))
    )
    groups = members.groupBy("component").agg(
        F.min("acctrefno").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.zeroifnull(F.sum("items")).alias("group_items"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "items")
