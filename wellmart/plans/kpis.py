"""Dashboard KPIs, published as views over the marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wellmart.filings import HAS_KEY, IS_IDLE, NO_MONTHS, NO_VOLUME, STATUS, YEAR
from wellmart.operators.merging import merge_best_row_query
from wellmart.plans import relations
from wellmart.plans.lookups import STATUS_LOOKUP
from wellmart.plans.well_years import FILING_MERGE_RULE
from wellmart.sources.warehouse import Warehouse

TOP_WELLS_PER_YEAR = 10


def publish_all(
    warehouse: Warehouse, as_of: date | None = None, revised: bool = False
) -> None:
    """Publish the three KPI views over the fact table, the well dimension and the well-years."""
    publish_top_wells(warehouse, as_of)
    publish_wells_by_status(warehouse, revised)
    publish_non_productive_wells(warehouse)


def publish_top_wells(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Publish each year's top wells by oil production, flagging the latest year up to ``as_of``.

    Spark applies the rank limit before the shuffle, so no single task processes a whole year.
    Ten rows remain per fact partition, and are broadcast for the join with the dimension.
    """
    current_year = as_of.year if as_of else "year(current_date())"
    query = f"""
        WITH ranked AS (
            SELECT well_sk, reporting_year, oil_produced_bbl,
                   row_number() OVER (PARTITION BY reporting_year
                                      ORDER BY oil_produced_bbl DESC, api_well_number) AS oil_rank
            FROM {{fact}}
        ),
        leaders AS (SELECT * FROM ranked WHERE oil_rank <= {TOP_WELLS_PER_YEAR})
        SELECT /*+ BROADCAST(leaders) */
               reporting_year, oil_rank, api_well_number, oil_produced_bbl,
               reporting_year <=> (SELECT max(reporting_year) FROM {{fact}}
                                   WHERE reporting_year <= {current_year}) AS is_latest_year,
               well_name, company_name, county, production_field, well_status_desc, well_type_desc
        FROM leaders JOIN {{wells}} USING (well_sk)"""
    return warehouse.publish_view(
        relations.TOP_WELLS, query, fact=relations.FACT, wells=relations.DIM_WELL
    )


def top_wells_of_year(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Return the published top wells for ``year`` (default: the latest), ordered by rank."""
    year_filter = col("is_latest_year") if year is None else col(YEAR) == year
    return warehouse.read(relations.TOP_WELLS).filter(year_filter).orderBy("oil_rank")


def publish_wells_by_status(warehouse: Warehouse, revised: bool = False) -> DataFrame:
    """Publish well counts by year and status in that year.

    The view merges only the status column from staging. If reports have been applied
    (``revised``), it reads the well-years instead.
    """
    status_query = merge_best_row_query("{source}", FILING_MERGE_RULE.needing([STATUS]))
    well_years_sql = "{source}" if revised else f"({status_query})"
    query = f"""
        WITH counts AS (
            SELECT reporting_year, well_status_code, count(*) AS wells
            FROM {well_years_sql} WHERE {HAS_KEY}
            GROUP BY reporting_year, well_status_code
        )
        SELECT reporting_year, well_status_code,
               coalesce(status_desc, '{STATUS_LOOKUP.unknown}') AS well_status_desc, wells
        FROM counts LEFT JOIN {{codes}} ON well_status_code = status_code"""
    return warehouse.publish_view(
        relations.WELLS_BY_STATUS,
        query,
        source=relations.WELL_YEARS if revised else relations.STAGING,
        codes=relations.STATUS_CODES,
    )


def publish_non_productive_wells(warehouse: Warehouse) -> DataFrame:
    """Publish well-years with no oil or gas volume, or no producing months, with the reason."""
    query = f"""
        SELECT api_well_number, reporting_year, months_in_production,
               oil_produced_bbl, gas_produced_mcf, water_produced_bbl,
               CASE WHEN NOT {NO_MONTHS} THEN 'no_volume'
                    WHEN NOT {NO_VOLUME} THEN 'no_months'
                    ELSE 'both' END AS reason
        FROM {{fact}} WHERE {IS_IDLE}"""
    return warehouse.publish_view(
        relations.NON_PRODUCTIVE_WELLS, query, fact=relations.FACT
    )
