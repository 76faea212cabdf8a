"""Entity resolution: find customer keys that belong to the same person.

Each rule generates match keys (tags) that matching customers share. Matching then groups by tag,
so the cost stays linear even if a third of all customers are duplicates of one another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import ascii_lower, empty_to_null, normalize_spelling
from lakeferry.operators.columns import with_columns_once
from lakeferry.operators.filters import all_filled
from lakeferry.operators.graph import group_by_shared_tags
from lakeferry.operators.joins import skew_join
from lakeferry.plans.scratch import materialize_measured

# Fields that must match at each confidence level, allowing for one typo.
MATCH_RULES = {
    "likely": ("first", "last", "born", "address"),
    "possible": ("first", "last", "born"),
}

# Shorter values must match exactly, since many distinct short words differ by only one letter.
_MIN_LENGTH_FOR_TYPO = 5


def cluster_by_contact(customers: DataFrame) -> DataFrame:
    """Assign ``master_key`` and ``cluster_size``, linking keys transitively by email or phone."""
    contacts = F.array(
        F.concat(F.lit("email:"), _normalize_email()),
        F.concat(F.lit("phone:"), _normalize_phone()),
    )
    duplicates = group_by_shared_tags(
        customers.select(
            F.col("customerkey").alias("node"), F.explode(contacts).alias("tag")
        )
    ).toDF("customerkey", "master_key")
    cluster_sizes, metrics = materialize_measured(
        duplicates.groupBy("master_key").agg((F.count("*") + 1).alias("cluster_size")),
        largest=F.max("cluster_size"),
    )
    members = (
        customers.select("customerkey")
        .distinct()
        .join(duplicates, "customerkey", "left")
    )
    members = members.withColumn("master_key", F.coalesce("master_key", "customerkey"))
    with_sizes = skew_join(
        members, cluster_sizes, ["master_key"], "left", metrics["largest"] or 1
    )
    return with_sizes.select("customerkey", "master_key", "cluster_size").fillna(
        {"cluster_size": 1}
    )


def find_fuzzy_matches(customers: DataFrame) -> DataFrame:
    """Find keys that probably duplicate a lower key but share no email or phone with it.

    Names, birth date and street address are compared ignoring case, accents, spaces and
    punctuation. One field may contain a typo: it must be equal after deleting a character from
    either or both values, which covers a deletion, insertion, substitution or transposition.
    Swapped first and last names also match. The ``confidence`` is ``likely`` if the addresses
    match as well, and otherwise ``possible``, since the customer may have moved.

    Matches are transitive, and ``matched_key`` is the lowest key in the cluster. A key has two rows
    if its likely and possible clusters have different lowest keys. The distance columns are
    Levenshtein distances.
    """
    normalized_columns = {
        "first": normalize_spelling("firstname"),
        "last": normalize_spelling("lastname"),
        "born": F.replace(F.col("birthdate").cast("string"), F.lit("-")),
        "address": empty_to_null(normalize_spelling("addressline1")),
        "email": _normalize_email(),
        "phone": _normalize_phone(),
    }
    normalized = with_columns_once(customers, normalized_columns)
    records, metrics = materialize_measured(
        normalized.select("customerkey", *normalized_columns).distinct(),
        rows=F.count("*"),
    )
    duplicates = (
        group_by_shared_tags(_build_fuzzy_match_keys(records, metrics["rows"]))
        .groupBy("node.customerkey", F.col("leader.customerkey").alias("matched_key"))
        .agg(F.min("node.confidence").alias("confidence"))
    )
    match_lookup = records.select(
        F.col("customerkey").alias("matched_key"), F.struct("*").alias("other")
    )
    pairs = skew_join(
        duplicates.join(records, "customerkey"),
        match_lookup,
        ["matched_key"],
        "inner",
        metrics["rows"],
    )

    def edit_distance(field: str) -> Column:
        return F.levenshtein(field, f"other.{field}")

    swapped_distance = F.levenshtein("first", "other.last") + F.levenshtein(
        "last", "other.first"
    )
    return pairs.filter(
        "(email = other.email OR phone = other.phone) IS NOT TRUE"
    ).select(
        "customerkey",
        "matched_key",
        "confidence",
        F.least(edit_distance("first") + edit_distance("last"), swapped_distance).alias(
            "name_distance"
        ),
        edit_distance("born").alias("birthdate_distance"),
        edit_distance("address").alias("address_distance"),
    )


def _build_fuzzy_match_keys(customers: DataFrame, row_count: int) -> DataFrame:
    """Build match keys per rule, expanding each field in turn into single-deletion variants.

    The unmodified value is also a variant. The remaining fields form a blocking key. Most blocking
    keys are unique, so most customers need no variants. Each customer is a separate node per rule,
    so a low-confidence match never extends a high-confidence cluster.
    """

    def build_block_entry(confidence: str, field: str) -> Column:
        fields = MATCH_RULES[confidence]
        # First and last names share a position in the match key, so swapped names still match.
        field_type = F.lit("name" if field in ("first", "last") else field)
        entry = F.struct(
            F.struct(F.lit(confidence).alias("confidence"), "customerkey").alias(
                "node"
            ),
            F.concat_ws(
                "|", field_type, *(other for other in fields if other != field)
            ).alias("rest"),
            F.col(field).alias("word"),
        )
        return F.when(all_filled(*fields), entry)

    entry_exprs = (
        build_block_entry(rule, field)
        for rule, fields in MATCH_RULES.items()
        for field in fields
    )
    block_entries = customers.select(F.inline(F.array_compact(F.array(*entry_exprs))))
    shared_blocks = block_entries.groupBy("rest").count().filter("count > 1")
    candidates = skew_join(
        block_entries, shared_blocks, ["rest"], "left_semi", 2 * row_count
    )
    length = F.length("word")
    # Deleting at position length + 1 yields the unmodified value.
    positions = F.sequence(
        F.when(length >= _MIN_LENGTH_FOR_TYPO, 1).otherwise(length + 1), length + 1
    )
    variants = F.transform(positions, lambda pos: F.overlay("word", F.lit(""), pos, 1))
    return candidates.withColumn("variant", F.explode(variants)).select(
        "node", F.concat_ws("|", "rest", "variant").alias("tag")
    )


def _normalize_email() -> Column:
    return empty_to_null(ascii_lower(F.trim("emailaddress")))


def _normalize_phone() -> Column:
    """Return the phone number's digits, or null if it has none or is an all-zero placeholder."""
    return F.when(
        F.col("phone").rlike("[1-9]"), F.regexp_replace("phone", "[^0-9]", "")
    )
