"""Freight standard costs: ten stored steps from orders and their lines to three audit tables.

A parcel is what one supplier ships for one order on one day, and a route is a supplier with a
service level. Parcels are priced from a tariff. A route's average cost per unit becomes its
standard rate, against which parcels, sales and credits for returns are then valued.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_money
from tidewharf.functions.times import day_of
from tidewharf.operators.joins import join_dimension
from tidewharf.plans.chain import Jobs, run_chain
from tidewharf.plans.reports.closing import Report, build_daily_summary, publish_report
from tidewharf.run import Run

FREIGHT_CHAIN = "freight_costs"
AUDIT_AMOUNTS = {
    "cost_audit": "variance",
    "sales_audit": "net_freight",
    "credit_audit": "freight_credit",
}

_ROUTE_KEY_COLUMNS = ["supplier_id", "service_level"]
_PARCEL_KEY_COLUMNS = ["order_id", *_ROUTE_KEY_COLUMNS, "ship_date"]


@dataclass(frozen=True)
class Tariff:
    """What carriers charge and what customers pay. The defaults are examples."""

    per_parcel: Decimal = Decimal("4.50")
    per_unit: Decimal = Decimal("0.35")
    express_levels: tuple[str, ...] = ("1-URGENT", "2-HIGH")
    express_factor: Decimal = Decimal("1.60")
    own_fleet_from_units: int = 2500
    own_fleet_factor: Decimal = Decimal("0.80")
    free_freight_from: Decimal = Decimal("100000")
    charge_per_unit: Decimal = Decimal("0.50")


@dataclass(frozen=True)
class FreightSteps:
    """The steps. Each reads the inputs or the stored results of earlier steps."""

    run: Run
    tariff: Tariff

    def route_matrix(self) -> DataFrame:
        """The volume on each supplier's routes."""
        return (
            self._lines()
            .groupBy("supplier_id")
            .agg(sum_money("units").alias("route_units"))
        )

    def parcel_master(self) -> DataFrame:
        """Each parcel's units and returned units, with its order's service level and value."""
        orders = self.run.inputs["orders"].selectExpr(
            "o_orderkey AS order_id",
            "o_orderpriority AS service_level",
            "o_totalprice AS value",
        )
        totals = (
            _cast_amount(F.sum(name)).alias(name)
            for name in ("units", "returned_units")
        )
        return (
            join_dimension(self._lines(), orders, "order_id")
            .fillna("unknown", ["service_level"])
            .groupBy(*_PARCEL_KEY_COLUMNS, _cast_amount("value").alias("order_value"))
            .agg(*totals)
        )

    def own_shipper_adjustment(self) -> DataFrame:
        """The suppliers busy enough for the own fleet, with its share of a carrier's cost."""
        routes = self.stored("route_matrix")
        busy = routes.filter(F.col("route_units") >= self.tariff.own_fleet_from_units)
        return busy.select(
            "supplier_id", F.lit(self.tariff.own_fleet_factor).alias("fleet_factor")
        )

    def customer_charge_adjustment(self) -> DataFrame:
        """What the customer pays for each parcel; nothing if the order earns free freight."""
        pays = F.col("order_value") < self.tariff.free_freight_from
        charge = _cast_amount(
            F.when(pays, F.col("units") * self.tariff.charge_per_unit)
        )
        charged = self.stored("parcel_master").withColumn("customer_charge", charge)
        return charged.drop("order_value")

    def parcel_cost(self) -> DataFrame:
        """Each parcel at the tariff."""
        tariff = self.tariff
        parcels = self.stored("customer_charge_adjustment")
        is_express = F.col("service_level").isin(*tariff.express_levels)
        cost = (
            (F.col("units") * tariff.per_unit + tariff.per_parcel)
            * F.when(is_express, tariff.express_factor).otherwise(Decimal(1))
            * F.coalesce("fleet_factor", F.lit(Decimal(1)))
        )
        adjusted = join_dimension(
            parcels, self.stored("own_shipper_adjustment"), "supplier_id"
        )
        return adjusted.select(*parcels.columns, _cast_amount(cost).alias("cost"))

    def standard_rate(self) -> DataFrame:
        """Each route's cost per unit; null for a route without units."""
        rate = F.try_divide(sum_money("cost"), sum_money("units")).cast("decimal(18,6)")
        return (
            self.stored("parcel_cost")
            .groupBy(*_ROUTE_KEY_COLUMNS)
            .agg(rate.alias("rate"))
        )

    def standard_cost(self) -> DataFrame:
        """Each parcel at its route's standard rate."""
        rated = join_dimension(
            self.stored("parcel_cost"), self.stored("standard_rate"), _ROUTE_KEY_COLUMNS
        )
        return rated.withColumn("standard_cost", _extended_price("units", "rate"))

    def cost_audit(self) -> DataFrame:
        """How far each parcel's cost lies from the standard."""
        variance = _cast_amount(F.col("cost") - F.col("standard_cost")).alias(
            "variance"
        )
        return self.stored("standard_cost").select(
            *_PARCEL_KEY_COLUMNS, "cost", "standard_cost", variance
        )

    def sales_audit(self) -> DataFrame:
        """The standard freight of each parcel that its customer's charge does not cover."""
        uncovered = _cast_amount(
            F.col("standard_cost") - F.col("customer_charge")
        ).alias("net_freight")
        return self.stored("standard_cost").select(
            *_PARCEL_KEY_COLUMNS, "customer_charge", uncovered
        )

    def credit_audit(self) -> DataFrame:
        """The standard freight of returned units."""
        returns = self.stored("standard_cost").filter(F.col("returned_units") > 0)
        return returns.select(
            *_PARCEL_KEY_COLUMNS,
            _extended_price("returned_units", "rate").alias("freight_credit"),
        )

    def stored(self, step: str) -> DataFrame:
        return self.run.table(f"freight_{step}").read()

    def _lines(self) -> DataFrame:
        """All order lines; those without a supplier form routes of their own."""
        return self.run.inputs["lineitem"].select(
            F.col("l_orderkey").alias("order_id"),
            F.coalesce("l_suppkey", F.lit(-1)).alias("supplier_id"),
            day_of("l_shipdate").alias("ship_date"),
            _cast_amount("l_quantity").alias("units"),
            _cast_amount(F.expr("if(l_returnflag = 'R', l_quantity, 0)")).alias(
                "returned_units"
            ),
        )


def build_freight_jobs(tariff: Tariff) -> Jobs:
    """The ten steps in running order, as jobs that each replace one table."""

    def store(step: Callable[[FreightSteps], DataFrame], run: Run) -> None:
        run.table(f"freight_{step.__name__}").replace(step(FreightSteps(run, tariff)))

    steps = (
        FreightSteps.route_matrix,
        FreightSteps.parcel_master,
        FreightSteps.own_shipper_adjustment,
        FreightSteps.customer_charge_adjustment,
        FreightSteps.parcel_cost,
        FreightSteps.standard_rate,
        FreightSteps.standard_cost,
        FreightSteps.cost_audit,
        FreightSteps.sales_audit,
        FreightSteps.credit_audit,
    )
    return {step.__name__: partial(store, step) for step in steps}


def run_freight_costs(run: Run, tariff: Tariff = Tariff()) -> Report:
    """Run the ten steps, stopping at the first failure, and report on the audit tables."""
    run_chain(run, FREIGHT_CHAIN, build_freight_jobs(tariff))
    steps = FreightSteps(run, tariff)
    audits = {
        f"freight_{step}": steps.stored(step).select("ship_date", amount)
        for step, amount in AUDIT_AMOUNTS.items()
    }
    return publish_report(run, "freight", build_daily_summary(audits))


def _extended_price(units: str, price: str) -> Column:
    return _cast_amount(F.col(units) * F.col(price))


def _cast_amount(value: Column | str) -> Column:
    """A parcel's figure with two decimals, 0 for null; 18 digits are stored as a plain integer."""
    return F.coalesce(value, F.lit(0)).cast("decimal(18,2)")
