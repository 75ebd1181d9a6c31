"""Graph analysis of the transfers in the clean table.

These functions run their Spark jobs eagerly and return a materialized result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import fraud_count, total_amount, txn_count
from riskloom.functions.numeric import MONEY_TOTAL_TYPE, flag, or_zero
from riskloom.functions.transactions import is_fraud
from riskloom.operators import graph
from riskloom.operators.skew import salted_join
from riskloom.sources.records import union_by_name
from riskloom.sources.workspace import Scratch, materialize


def build_transfer_edges(clean_df: DataFrame) -> DataFrame:
    """Return a ``src`` to ``dst`` edge for each transfer between distinct, non-null accounts."""
    transfers = clean_df.where(
        (F.col("txn_type") == "TRANSFER") & (F.col("name_orig") != F.col("name_dest"))
    )
    return transfers.select(
        F.col("name_orig").alias("src"),
        F.col("name_dest").alias("dst"),
        "step",
        "amount",
        "is_fraud",
    )


def find_transfer_networks(clean_df: DataFrame) -> DataFrame:
    """Return each account with a transfer, with its connected component's size and fraud count."""
    with Scratch(clean_df.sparkSession, "flow-groups") as scratch:
        edges = _save_aggregated_edges(
            clean_df, scratch, txn_count("transfers"), fraud_count("frauds")
        )
        members = scratch.save(graph.connected_components(edges, scratch))
        sender_totals = edges.groupBy(F.col("src").alias("name")).agg(
            F.sum("transfers").alias("transfers"), F.sum("frauds").alias("frauds")
        )
        by_component = members.join(sender_totals, "name", "left").groupBy("component")
        summaries = by_component.agg(
            F.min("name").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("transfers").alias("group_transfers"),
            F.sum("frauds").alias("group_frauds"),
        )
        return _join_component_summaries(members, summaries)


def find_transfer_rings(clean_df: DataFrame) -> DataFrame:
    """Return each account on a cycle, with a summary of its ring (strongly connected component)."""
    with Scratch(clean_df.sparkSession, "flow-rings") as scratch:
        edges = _save_aggregated_edges(clean_df, scratch, total_amount("amount"))
        members = scratch.save(graph.strongly_connected_components(edges, scratch))
        internal_edges = (
            graph.join_endpoint_values(edges, members, graph.find_hub_nodes(edges))
            .where("src_component = dst_component")
            .selectExpr("src_component AS component", "amount")
        )
        by_component = union_by_name([members, internal_edges]).groupBy("component")
        summaries = by_component.agg(
            F.min("name").alias("ring_id"),
            F.count("name").alias("ring_size"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("ring_amount"),
        )
        return _join_component_summaries(members, summaries)


def find_three_party_cycles(clean_df: DataFrame) -> DataFrame:
    """Return the three-account transfer cycles, rotated to start at the smallest account name."""
    with Scratch(clean_df.sparkSession, "three-party-flows") as scratch:
        edges = _save_aggregated_edges(clean_df, scratch, total_amount("weight"))
        cycles = graph.directed_triangles(edges, scratch)
        start_index = (
            F.array_position("legs.src", F.array_min("legs.src")).cast("int") - 1
        )
        legs = [F.get("legs", (start_index + offset) % 3) for offset in range(3)]
        flows = cycles.select(
            *[
                leg.src.alias(f"account_{name}")
                for leg, name in zip(legs, ("a", "b", "c"))
            ],
            *[
                leg.weight.alias(f"amount_{name}")
                for leg, name in zip(legs, ("ab", "bc", "ca"))
            ],
        )
        return materialize(flows, "three-party-flows")


def trace_fraud_funds(clean_df: DataFrame) -> DataFrame:
    """Return accounts reachable by stolen funds, with the earliest step and a ``direct`` flag."""
    with Scratch(clean_df.sparkSession, "funds-trace") as scratch:
        timed_edges = (
            build_transfer_edges(clean_df)
            .dropna(subset="step")
            .withColumnRenamed("step", "time")
        )
        edges = scratch.save(
            timed_edges.select("src", "dst", "time", flag(is_fraud()).alias("direct"))
        )
        fraud_edges = edges.where(F.col("direct") == 1).withColumnRenamed("dst", "node")
        arrivals = graph.earliest_arrivals(
            edges, fraud_edges.select("node", "time"), scratch
        )
        traced = arrivals.join(
            fraud_edges.select("node", "direct").distinct(), "node", "left"
        ).select(
            F.col("node").alias("account"),
            F.col("time").alias("first_step"),
            or_zero(F.col("direct")).alias("direct"),
        )
        return materialize(traced, "funds-trace")


def _save_aggregated_edges(
    clean_df: DataFrame, scratch: Scratch, *totals: Column
) -> DataFrame:
    """Aggregate transfers into one edge per (src, dst) pair and save them to scratch storage."""
    return scratch.save(
        build_transfer_edges(clean_df).groupBy("src", "dst").agg(*totals)
    )


def _join_component_summaries(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join accounts to their component summary, salting as one component usually dominates."""
    joined = salted_join(members, summaries, ["component"], "name").drop("component")
    return materialize(joined.withColumnRenamed("name", "account"), "network-members")
