"""Cluster agents by their SLA breach, missed call and cancelled call rates."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits import calls
from afterdesk.concurrency import run_concurrently
from afterdesk.plans.inputs import read_cleaned_blocks, read_cleaned_calls
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.datasets import write_dataset

RATE_COLUMNS = ("breach_rate", "missed_rate", "cancel_rate")

# K-means converges to a local optimum, so run it with several fixed seeds and keep the best fit.
_SEEDS = range(6)
_AGENTS_PER_TASK = 500_000


def _compute_agent_rates(
    blocks: DataFrame, attempts: DataFrame, rules: Rules
) -> DataFrame:
    block_stats = blocks.groupBy("agent").agg(
        (F.count_if(calls.breaches_sla(rules.sla_minutes)) / F.count("*")).alias(
            "breach_rate"
        ),
        F.count_if(calls.needs_first_call(rules)).alias("due"),
    )
    call_stats = attempts.groupBy("agent").agg(
        (F.count_if(calls.is_cancelled()) / F.count("*")).alias("cancel_rate")
    )
    missed_counts = (
        calls.missing_first_calls(blocks, attempts, rules).groupBy("agent").count()
    )
    return (
        block_stats.where(F.col("due") > 0)
        .join(call_stats, "agent")
        .join(missed_counts, "agent", "left")
        .withColumn("missed_rate", F.coalesce("count", F.lit(0)) / F.col("due"))
        .select("agent", *RATE_COLUMNS)
    )


def _standardize(rates: DataFrame, num_agents: int) -> DataFrame:
    """Add the standardized rates as ``features``, with deterministic partitioning and row order.

    Seeded sampling is only reproducible over the same partitions in the same order.
    """
    partitioned = rates.repartition(1 + num_agents // _AGENTS_PER_TASK, "agent")
    points = VectorAssembler(inputCols=list(RATE_COLUMNS), outputCol="rates").transform(
        partitioned
    )
    points = scratch.checkpoint(points.sortWithinPartitions("agent"))
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True)
    return scaler.fit(points).transform(points)


def _fit_kmeans(
    points: DataFrame, groups: int, seed: int
) -> tuple[int, float, KMeansModel]:
    """Return a sort key (most non-empty clusters, then lowest cost) and the fitted model."""
    model = KMeans(k=groups, seed=seed, predictionCol="cluster").fit(points)
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_non_empty, round(model.summary.trainingCost, 9), model


def agent_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    groups: int = 4,
) -> DataFrame:
    """Cluster agents by SLA breach, missed call and cancelled call rates, to target coaching.

    Agents with at least one first call due and one call made are clustered by k-means on their
    standardized rates. Each cluster's size and mean rates are written to ``cluster_profiles``.
    """
    blocks = read_cleaned_blocks(spark, data_dir, rules)
    attempts = read_cleaned_calls(spark, data_dir, rules)
    rates, num_agents = scratch.materialize_with_count(
        _compute_agent_rates(blocks, attempts, rules)
    )
    if num_agents:
        points = _standardize(rates, num_agents)
        fits = run_concurrently(
            spark, *[partial(_fit_kmeans, points, groups, seed) for seed in _SEEDS]
        )
        *_, model = min(fits, key=lambda fit: fit[:2])
        clustered = model.transform(points).select(*rates.columns, "cluster")
    else:
        clustered = rates.withColumn("cluster", F.lit(0))

    folder = scratch.resolve_output_folder(spark, output_dir)
    agent_clusters = write_dataset(clustered, folder, "agent_clusters")
    mean_rates = [F.avg(rate).alias(f"mean_{rate}") for rate in RATE_COLUMNS]
    profiles = agent_clusters.groupBy("cluster").agg(
        F.count("*").alias("agents"), *mean_rates
    )
    write_dataset(profiles, folder, "cluster_profiles")
    return agent_clusters
