"""Security master processing and company ownership graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import positive_or_null
from tapeloom.functions.text import ordinal_encode, normalize_whitespace
from tapeloom.ml.encoding import Encoder
from tapeloom.operators.graph import (
    symmetrise_edges,
    connected_components,
    hop_counts,
    laplacian,
)
from tapeloom.operators.joins import stack, with_group_aggregates
from tapeloom.operators.reshape import unnest
from tapeloom.sources.html_tables import extract_table_cells
from tapeloom.sources.tables import load
from tapeloom.sources.text_files import (
    read_delimited,
    read_json_lines,
    write_delimited,
    write_json_lines,
)
from tapeloom.workspace import materialize, new_scratch_path, spread

# Listing tiers, ordered from lowest to highest.
TIERS = ("entry", "standard", "prime")


def listing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise company names and tiers, and explode tags to one row per listing and tag."""
    listings = load(spark, data_dir, "listings").withColumn(
        "clean_name", F.lower(normalize_whitespace("company_name"))
    )
    return unnest(listings, "tags", "tag", "tag_no").select(
        "symbol",
        "tag_no",
        "tag",
        "clean_name",
        F.length("clean_name").alias("name_length"),
        F.array_size(F.split("clean_name", " ")).alias("n_words"),
        ordinal_encode(F.lower(F.trim("tier")), TIERS).alias("tier_code"),
    )


def listing_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode sectors, tiers and tags as codes and indicator vectors, saving the levels to ``<output>/levels``."""
    listings = load(spark, data_dir, "listings")
    encoder = Encoder.fit(listings, ["sector", "tier", "tags"])
    encoder.save(spark, f"{output or new_scratch_path(spark, 'encoding')}/levels")
    return listings.select(
        "symbol",
        encoder.code("sector").alias("sector_code"),
        encoder.one_hot("sector").alias("sector_vector"),
        encoder.one_hot("tier", drop_first=True, mark_null=True).alias("tier_vector"),
        encoder.multi_hot("tags").alias("tag_vector"),
    )


def listing_text_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the security master as gzipped TSV and JSON Lines, then read both back and return their union."""
    output = output or new_scratch_path(spark, "export")
    listings = load(spark, data_dir, "listings").select(
        "symbol", "company_name", "tier", "fact_sheet"
    )
    write_delimited(listings, f"{output}/tsv", "\t", "gzip")
    write_json_lines(listings, f"{output}/json")
    dfs_by_format = {
        "tsv": read_delimited(
            spark, f"{output}/tsv", listings.schema, "\t", multiLine=True, lineSep="\n"
        ),
        "json": read_json_lines(spark, f"{output}/json", listings.schema),
    }
    return stack(dfs_by_format, "file_format")


def fact_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from the companies' HTML fact sheets."""
    return extract_table_cells(
        spread(load(spark, data_dir, "listings")), ["symbol"], "fact_sheet"
    )


def _load_ownership_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load(spark, data_dir, "ownership_links")
        .dropna(subset="held_symbol")
        .toDF("node", "other", "weight")
    )


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ownership graph's connected components, their highest-degree hubs and each member's hops to its hub."""
    edges = materialize(
        symmetrise_edges(
            _load_ownership_edges(spark, data_dir).drop("weight")
        ).distinct()
    )
    degrees = edges.groupBy("node").agg(
        F.count_if(F.col("node") != F.col("other")).alias("degree")
    )
    hub = F.min(F.struct(-F.col("degree"), "node"))["node"]
    members = degrees.join(connected_components(edges.filter("node >= other")), "node")
    members = materialize(
        with_group_aggregates(
            members, ["component"], {"size": F.count("*"), "source": hub}
        )
    )
    with_hops = members.join(
        hop_counts(edges, members.select("node", "source")), "node"
    )
    return with_hops.toDF(
        "symbol", "n_neighbours", "group_symbol", "group_size", "hub_symbol", "hops"
    )


def ownership_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unnormalised and degree-normalised Laplacian entries of the stake-weighted ownership graph."""
    entries = laplacian(
        _load_ownership_edges(spark, data_dir)
        .distinct()
        .withColumn("weight", positive_or_null("weight"))
    )
    return entries.withColumnsRenamed({"node": "symbol", "other": "other_symbol"})
