"""Entity resolution and clustering: company name variants, company networks and well sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wellmart.filings import COMPANY, LOCATION, WELL
from wellmart.functions.geo import parse_position
from wellmart.functions.numbers import total
from wellmart.functions.text import match_text
from wellmart.operators.components import with_connected_components
from wellmart.operators.joins import with_group_totals
from wellmart.operators.proximity import with_proximity_groups
from wellmart.operators.spelling import with_fuzzy_match_groups
from wellmart.sources.scratch import materialize

# Shorter names that differ by one character are too often different companies.
MIN_TYPO_LENGTH = 8
SITE_METRES = 100.0


def canonicalise_company_names(raw: DataFrame) -> DataFrame:
    """Map each company name to the most frequent spelling in its fuzzy match group."""
    name_counts = materialize(
        raw.groupBy(COMPANY)
        .agg(count("*").alias("filings"))
        .withColumn("match_text", match_text(col(COMPANY)))
    ).filter("match_text != ''")
    grouped = materialize(
        with_fuzzy_match_groups(name_counts, "match_text", MIN_TYPO_LENGTH)
    )
    canonical_name = expr(
        f"min(struct(-filings, {COMPANY})).{COMPANY} AS canonical_name"
    )
    return with_group_totals(
        grouped, ["component"], "group_spellings", canonical_name
    ).select(COMPANY, "filings", "canonical_name", "group_spellings")


def build_company_networks(staged: DataFrame) -> DataFrame:
    """Group companies into connected components based on shared wells.

    A well's companies are linked to an anchor, the name that sorts first, instead of pairwise.
    This keeps the graph as small as the company list and counts each well under one company.
    """
    well_companies = staged.filter(f"{WELL} IS NOT NULL AND {COMPANY} != ''").select(
        WELL, COMPANY
    )
    with_anchor = with_group_totals(
        well_companies.distinct(), [WELL], "holders", F.min(COMPANY).alias("anchor")
    )
    edges = materialize(
        with_anchor.groupBy(COMPANY, "anchor").agg(count("*").alias("wells"))
    )
    companies = edges.groupBy(COMPANY).agg(
        total("wells"),
        expr(f"sum(wells) FILTER (WHERE {COMPANY} = anchor) AS anchored_wells"),
    )
    grouped = materialize(
        with_connected_components(companies, COMPANY, edges.select(COMPANY, "anchor"))
    )
    return with_group_totals(
        grouped,
        ["component"],
        "group_companies",
        F.min(COMPANY).alias("group_name"),
        F.sum("anchored_wells").alias("group_wells"),
    ).select(COMPANY, "wells", "group_name", "group_companies", "group_wells")


def cluster_well_sites(
    dim_well: DataFrame, radius_metres: float = SITE_METRES
) -> DataFrame:
    """Cluster geolocated wells into sites, adding each site's well count and lifetime oil."""
    geolocated = materialize(
        dim_well.withColumn("position", parse_position(col(LOCATION))).select(
            WELL, "position.latitude", "position.longitude", "lifetime_oil_bbl"
        )
    ).filter("latitude IS NOT NULL")
    grouped = materialize(
        with_proximity_groups(geolocated, "latitude", "longitude", radius_metres)
    )
    return with_group_totals(
        grouped,
        ["component"],
        "site_wells",
        F.min(WELL).alias("site_id"),
        F.sum("lifetime_oil_bbl").alias("site_oil_bbl"),
    ).select(WELL, "latitude", "longitude", "site_id", "site_wells", "site_oil_bbl")
