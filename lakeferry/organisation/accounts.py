"""Chart of accounts hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.hierarchy import ancestor_pairs


def account_bridge(accounts: DataFrame) -> DataFrame:
    """Build the rollup bridge table linking each account to itself and all its ancestors.

    Multiply a descendant's amount by ``weight`` to get its contribution to the ancestor's total.
    At each level, the rollup sign ``-`` subtracts an account and ``~`` excludes it.
    """
    sign = F.col("rollupsign")
    edges = accounts.select(
        F.col("accountkey").alias("key"),
        F.col("parentaccountkey").alias("parent"),
        F.when(sign == "-", -1).when(sign == "~", 0).otherwise(1).alias("factor"),
    )
    return ancestor_pairs(edges).withColumnsRenamed(
        {"ancestor": "ancestor_key", "descendant": "descendant_key"}
    )
