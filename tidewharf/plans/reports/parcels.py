"""Price shipped parcels using the carrier's routes and tariffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.groups import latest_per_key
from tidewharf.operators.joins import join_dimension
from tidewharf.run import Run

PRICED, OWN_SHIPPER = "priced", "own_shipper"


def parcel_costs(
    parcels: DataFrame, routes: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return the latest record for each parcel with its zone, `freight_cost` and `net_cost`.

    The zone comes from the route version effective on the ship date, and the price from the lowest
    weight band that covers the parcel. Ties on effective date or weight limit go to the highest id.
    Parcels shipped on the customer's own carrier account have zero freight cost, and credits are
    negated. Net cost is the freight cost minus the customer charge. If a parcel cannot be priced,
    `outcome` gives the reason.

    Route versions and weight bands are collected into small sorted arrays, so both lookups are
    many-to-one equi-joins with no row fan-out.
    """
    route_versions = _steps(
        routes, ["depot_id", "dest_area"], "valid_from", "route_id", "zone_nbr"
    )
    weight_bands = _steps(
        tariffs, ["service", "zone_nbr"], "max_grams", "tariff_id", "price"
    )
    eligible_versions = F.filter(
        "steps", lambda version: version["edge"] <= F.col("ship_date")
    )
    eligible_bands = F.filter(
        "steps", lambda band: band["edge"] >= F.col("weight_grams")
    )

    latest = latest_per_key(parcels, ["parcel_id"], ["recorded_at"])
    with_zone = join_dimension(
        latest, route_versions, ["depot_id", "dest_area"]
    ).select(
        *latest.columns,
        F.try_element_at(eligible_versions, F.lit(-1))["value"].alias("zone_nbr"),
    )
    sign = F.when(F.col("doc_type") == "SALE", 1).when(
        F.col("doc_type") == "CREDIT", -1
    )
    outcome = (
        F.when(sign.isNull(), "unknown_document")
        .when(F.col("own_shipper"), OWN_SHIPPER)
        .when(F.col("zone_nbr").isNull(), "no_route")
        .when(F.col("price").isNull(), "no_price")
        .otherwise(PRICED)
    )
    cost = F.when(F.col("own_shipper"), 0).otherwise(F.col("price"))
    return (
        join_dimension(with_zone, weight_bands, ["service", "zone_nbr"])
        .withColumn("price", F.get(eligible_bands, 0)["value"])
        .select(
            "parcel_id",
            "ship_date",
            "depot_id",
            "zone_nbr",
            outcome.alias("outcome"),
            _cast_amount(sign * cost).alias("freight_cost"),
            _cast_amount(sign * (cost - F.zeroifnull("customer_charge"))).alias(
                "net_cost"
            ),
        )
    )


def rate_parcels(run: Run) -> DataFrame:
    """Price the parcels and overwrite the `parcel_costs` table."""
    tables = (
        run.inputs[f"freight_{name}"] for name in ("parcels", "routes", "tariffs")
    )
    return run.table("parcel_costs").replace(parcel_costs(*tables))


def _steps(
    df: DataFrame, keys: list[str], boundary_col: str, id_col: str, value_col: str
) -> DataFrame:
    """Collect a sorted `steps` array of (`edge`, `value`) structs per key, one per boundary."""
    deduplicated = latest_per_key(
        df.dropna(subset=[*keys, boundary_col]), [*keys, boundary_col], [id_col]
    )
    step = F.struct(F.col(boundary_col).alias("edge"), F.col(value_col).alias("value"))
    return deduplicated.groupBy(*keys).agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )


def _cast_amount(value: Column) -> Column:
    return value.cast("decimal(13,2)")
