"""Fuzzy matching of agent names between the blocks and calls tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.functions.identifiers import comparable_name, strip_agent_prefix
from afterdesk.operators.history import top_n_per_key
from afterdesk.operators.joins import join_on, lookup_join
from afterdesk.operators.similarity import edit_distance_join
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS
from afterdesk.sources.tables import read_table


def agent_name_matches(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_distance: int = 2,
) -> DataFrame:
    """Map agent names that appear only in blocks to their closest match in the calls table.

    The audit reports every first call for these names as missing. Names are compared by edit
    distance, ignoring case, spaces and periods; ``candidates`` counts the names tied for closest.
    """
    name, on_block = F.col("name"), F.col("on_block")
    block_agents = read_table(spark, data_dir, BLOCKS).select("agent", F.lit(True))
    call_agents = read_table(spark, data_dir, CALLS).select(
        strip_agent_prefix(F.col("agent"), rules.agent_prefix_width), F.lit(False)
    )
    names = scratch.materialize(
        block_agents.union(call_agents)
        .toDF("name", "on_block")
        .where(name.isNotNull() & (on_block | (name != "")))
        .groupBy(name)
        .agg(
            F.count_if(on_block).alias("block_rows"),
            F.bool_or(~on_block).alias("on_calls"),
        )
        .withColumn("form", comparable_name(name))
    )
    unmatched_names = names.where(~F.col("on_calls"))
    call_names = (
        names.where("on_calls")
        .groupBy(F.col("form").alias("call_form"))
        .agg(F.min(name).alias("call_agent"), F.count("*").alias("spellings"))
    )
    fuzzy_matches = edit_distance_join(
        unmatched_names.select("form"), call_names.select("call_form"), max_distance
    )
    matches_by_distance = (
        join_on(fuzzy_matches, call_names, ["call_form"])
        .groupBy("form", "distance")
        .agg(
            F.min("call_agent").alias("call_agent"),
            F.sum("spellings").alias("candidates"),
        )
    )
    best_matches = top_n_per_key(matches_by_distance, ["form"], ["distance"], 1, "rank")
    return lookup_join(unmatched_names, best_matches, ["form"]).select(
        name.alias("block_agent"),
        "block_rows",
        "call_agent",
        "distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
