"""Graph analysis of phones that appear together on a block as the main and extra number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.functions.identifiers import is_full_phone, normalize_phone
from afterdesk.operators.graph import connected_components, find_nearest_source
from afterdesk.operators.joins import join_on, lookup_join
from afterdesk.rules import DEFAULT_RULES, FRAUD, Rules
from afterdesk.schemas import BLOCKS, CASES
from afterdesk.sources.tables import read_table


def _phone_to_node_id(column: str, rules: Rules) -> Column:
    """Cast a full phone number to bigint for faster shuffles and comparisons; null if invalid."""
    phone = normalize_phone(F.col(column), rules.phone_width)
    return F.when(is_full_phone(phone, rules.phone_width), phone.try_cast("bigint"))


def _node_id_to_phone(column: str, rules: Rules) -> Column:
    return F.lpad(F.col(column).cast("string"), rules.phone_width, "0")


def _build_phone_edges(blocks: DataFrame, rules: Rules) -> DataFrame:
    main_id = _phone_to_node_id("phone", rules)
    extra_id = _phone_to_node_id("extra_phone", rules)
    return (
        blocks.where(F.col("extra_phone").isNotNull())
        .select(main_id.alias("node"), extra_id.alias("neighbour"))
        .where(F.col("node") != F.col("neighbour"))
    )


def linked_phone_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group linked phones into connected components, such as households, firms or fraud rings.

    Each group is identified by its smallest phone number. ``group_operations`` counts the distinct
    operations whose main phone is in the group, whether or not they have an extra phone.
    """
    blocks = read_table(spark, data_dir, BLOCKS)
    components = scratch.materialize(
        connected_components(_build_phone_edges(blocks, rules))
    )
    groups = components.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("group_size")
    )
    operations = blocks.select(
        _phone_to_node_id("phone", rules).alias("node"), "operation_id"
    ).dropna()
    operation_counts = (
        join_on(operations, components, ["node"])
        .groupBy("label")
        .agg(F.count_distinct("operation_id").alias("group_operations"))
    )
    return lookup_join(
        components, groups.join(operation_counts, "label", "left"), ["label"]
    ).select(
        _node_id_to_phone("node", rules).alias("phone"),
        _node_id_to_phone("smallest", rules).alias("group_phone"),
        "group_size",
        F.coalesce("group_operations", F.lit(0)).alias("group_operations"),
    )


def fraud_link_distance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each phone's hop count to the nearest confirmed fraud phone, for prioritization.

    ``fraud_phone`` is that nearest phone, with ties broken by the smallest number. Unreachable
    phones are omitted.
    """
    fraud_cases = read_table(spark, data_dir, CASES).where(F.col("fraud_flag") == FRAUD)
    fraud_phones = fraud_cases.select(
        _phone_to_node_id("phone", rules).alias("node")
    ).dropna()
    edges = _build_phone_edges(read_table(spark, data_dir, BLOCKS), rules)
    return find_nearest_source(edges, fraud_phones).select(
        _node_id_to_phone("node", rules).alias("phone"),
        "hops",
        _node_id_to_phone("source", rules).alias("fraud_phone"),
    )
