"""Cluster related tax numbers (NIFs) using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fornada.functions.text import match_key
from fornada.operators.components import connected_components
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage

# An email shared by more NIFs than this is treated as a placeholder entered at the till.
MAX_NIFS_PER_EMAIL = 20


def cluster_by_email(
    records: DataFrame, max_nifs: int = MAX_NIFS_PER_EMAIL
) -> DataFrame:
    """Cluster the NIFs in (nif, email) records that are transitively linked by shared emails."""
    email = when(col("email").contains("@"), match_key(col("email")))
    nif_emails = stage(records.select("nif", email.alias("email")).distinct(), "uses")
    email_stats = (
        nif_emails.dropna()
        .groupBy("email")
        .agg(F.min("nif").alias("first_nif"), count("*").alias("nifs"))
    )
    # Linking each NIF to the email's lowest NIF gives the same components as linking all pairs.
    shared_emails = email_stats.filter(col("nifs").between(2, max_nifs))
    edges = lookup_join(
        nif_emails, shared_emails, ["email"], spread_by=["nif"], how="inner"
    )
    return cluster_nifs(nif_emails, edges.select("nif", "first_nif"))


def cluster_nifs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each NIF in `nodes` with the lowest NIF and the size of its connected component."""
    components = connected_components(edges).withColumnRenamed("node", "nif")
    return (
        nodes.select("nif")
        .distinct()
        .join(components, "nif", "left")
        .select(
            "nif",
            coalesce("component", "nif").alias("cluster_nif"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
