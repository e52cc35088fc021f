"""Items that go together because the same users use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.core import group_figures, top_k
from marketlens.session import reliable_checkpoint

BLOCK = 200  # items of one user that are paired in one go


def related_items(df: DataFrame, user: str, item: str, min_shared: int = 5, k: int = 5) -> DataFrame:
    """For each item, the ``k`` items whose users overlap with its own the most.

    similarity = users of both / users of at least one. Pairs with fewer than
    ``min_shared`` common users don't count. Returns ``item``, rank, related, shared and similarity;
    ties go to the larger shared, then to the smaller item.

    The items of a very active user are dealt into blocks of about ``BLOCK``, and
    pairs of blocks are spread over the tasks, so no user is left out and none
    fills a task. Pairs are added up in the tasks before they are shuffled.
    """
    uses = reliable_checkpoint(df.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct())
    users = group_figures(uses.groupBy("item").agg(F.count("*").alias("users")).where(F.col("users") >= min_shared))
    uses = uses.join(users.select("item"), "item")  # other items have no pair that counts
    blocks = uses.groupBy("user").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    lists = uses.join(blocks, "user").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    lists = reliable_checkpoint(lists.groupBy("user", "blocks", "block").agg(F.collect_list("item").alias("items")))

    left = lists.withColumn("other", F.explode(F.sequence("block", F.col("blocks") - 1)))
    right = lists.select("user", F.col("block").alias("other"), F.col("items").alias("others"))
    pairs = left.join(right, ["user", "other"]).select((F.col("block") == F.col("other")).alias("same"), "others", F.explode("items").alias("a"))
    pairs = pairs.select("same", "a", F.explode("others").alias("b")).where(~F.col("same") | (F.col("a") < F.col("b")))
    shared = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("shared"))
    both = shared.where(F.col("shared") >= min_shared).select("shared", F.inline(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("related")), F.struct(F.col("b").alias("item"), F.col("a").alias("related"))
    )))
    both = both.join(users, "item").join(users.select(F.col("item").alias("related"), F.col("users").alias("others")), "related")
    scored = both.withColumn("similarity", F.col("shared") / (F.col("users") + F.col("others") - F.col("shared")))
    top = top_k(scored, ["item"], [F.col("similarity").desc(), F.col("shared").desc(), F.col("related")], k)
    return top.select(F.col("item").alias(item), "rank", "related", "shared", "similarity")
