"""Recommend products based on the purchase history of a borrower and of similar borrowers.

A product's score is the probability that it is the borrower's next purchase::

    P(category | borrower) * P(product | category)

The first factor is the borrower's category distribution, smoothed toward the overall distribution.
The second is the product's popularity among the borrowers who buy in that category.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.dedupe import top_n_per_key
from lendlake.operators.running import running_totals
from lendlake.session import checkpoint_as_table

# Weight of the overall category distribution when smoothing each borrower's, in purchases.
PRIOR_PURCHASES = 1.0

_ALL_PRODUCTS = "all"


def get_purchases(collateral_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return the borrower, product, category and account opening date of each financed item."""
    items_df = collateral_df.select(
        "acctrefno",
        F.col("userdef04").alias("product"),
        F.col("userdef11").alias("category"),
    )
    buyers_df = accounts_df.select(
        "acctrefno", "accountid", F.col("creationdate").cast("date").alias("bought_on")
    )
    return (
        items_df.dropna(subset="product")
        .join(buyers_df.dropna(), "acctrefno")
        .drop("acctrefno")
    )


def recommend_products(
    purchases_df: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Return each borrower's top ``count`` unpurchased products, using purchases before ``cutoff``.

    The result is exact without cross joining borrowers with the catalogue. Within a category,
    scores follow popularity, so only the top ``count`` products that the borrower does not own are
    candidates. The overall ranking likewise covers categories the borrower has never bought from.
    """
    history_df = purchases_df.filter(F.col("bought_on") < cutoff)
    owned_df = checkpoint_as_table(
        history_df.groupBy("accountid", "product").agg(
            F.max("category").alias("category")
        )
    )
    catalogue_df = checkpoint_as_table(_rank_products_by_popularity(owned_df))
    owned_df = owned_df.drop("category")
    affinity_df = checkpoint_as_table(
        owned_df.join(catalogue_df, "product")
        .groupBy("accountid", "shelf")
        .agg(F.count("*").alias("owned"), F.max("shelf_size").alias("shelf_size"))
    )

    max_rank = F.least(F.col("owned") + count, F.col("shelf_size"))
    ranks = F.explode(F.sequence(F.lit(1), max_rank)).alias("rank")
    candidate_ranks_df = affinity_df.select("accountid", "shelf", "owned", ranks)
    candidates_df = candidate_ranks_df.join(catalogue_df, ["shelf", "rank"])
    affinity_weight = F.when(
        F.col("shelf") != _ALL_PRODUCTS, F.col("owned") * F.col("shelf_share")
    )
    weights_df = (
        candidates_df.groupBy("accountid", "product")
        .agg(
            F.max(
                F.zeroifnull(affinity_weight) + PRIOR_PURCHASES * F.col("share")
            ).alias("weight")
        )
        .join(owned_df, ["accountid", "product"], "left_anti")
    )
    top_products_df = top_n_per_key(
        weights_df, ["accountid"], [F.desc("weight"), F.asc("product")], count
    )
    owned_counts_df = affinity_df.filter(F.col("shelf") == _ALL_PRODUCTS).select(
        "accountid", "owned"
    )
    score = F.col("weight") / (F.col("owned") + PRIOR_PURCHASES)
    return top_products_df.join(owned_counts_df, "accountid").select(
        "accountid", "position", "product", score.alias("score")
    )


def _rank_products_by_popularity(owned_df: DataFrame) -> DataFrame:
    """Rank products by borrower count, per category and overall; ``shelf`` identifies the scope."""
    products_df = owned_df.groupBy("product").agg(
        F.count("*").alias("borrowers"), F.max("category").alias("category")
    )
    ranking_scopes = F.array(
        F.lit(_ALL_PRODUCTS), F.concat_ws(" ", F.lit("category"), "category")
    )
    ranked_df = running_totals(
        products_df.select(
            "product", "borrowers", F.explode(ranking_scopes).alias("shelf")
        ),
        ["shelf"],
        [F.desc("borrowers"), F.asc("product")],
        {"rank": F.lit(1)},
        {"shelf_size": F.lit(1), "shelf_borrowers": F.col("borrowers")},
    )
    return ranked_df.select(
        "product",
        "shelf",
        "rank",
        "shelf_size",
        (F.col("borrowers") / F.col("shelf_borrowers")).alias("shelf_share"),
        F.try_divide("borrowers", F.lit(owned_df.count())).alias("share"),
    )
