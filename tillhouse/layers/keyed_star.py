"""Star schema with stable integer surrogate keys, for warehouses that use them for joins and caching.

An order may reference a late-arriving user or product. The dimension then gets an inferred member with null
attributes, so the fact receives its permanent key immediately. The attributes are filled in when the record arrives.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.steps import Step, run_steps
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize_with_metric

# Surrogate key reserved for the member that represents a null natural key.
NULL_ID_SURROGATE_KEY = 0

KEYED_FACTS_SCHEMA = schemas.columns(
    schemas.columns(
        order_id=schemas.TEXT, user_key=schemas.LONG, product_key=schemas.LONG
    ),
    schemas.FACT_ORDERS[3:],
)


class SurrogateKeyDimension:
    """A dimension that permanently maps its natural key (the first column) to an integer surrogate ``key``."""

    def __init__(self, lake: Lake, name: str, schema: StructType, key: str):
        self.name = name
        self.key = key
        self.natural_id, *self._attributes = schema.names
        table_schema = schemas.columns(
            schemas.columns(**{key: schemas.LONG}), schema, is_inferred=schemas.BOOLEAN
        )
        self.table = lake.table(f"gold/keyed/{name}", table_schema)

    def load(self, updates: DataFrame, facts: DataFrame) -> int:
        """Upsert ``updates`` and add inferred members for natural keys that appear only in ``facts``.

        New members get the next available surrogate keys. Members are never deleted.
        """
        self.table.recover()
        natural_key = self.natural_id
        surrogate_key = F.col(self.key)
        attributes = F.struct(*self._attributes)
        existing_attributes = F.when(~F.col("is_inferred"), attributes).alias("known")
        members = (
            filter_not_null(self.table.read_or_empty(), natural_key)
            .select(natural_key, surrogate_key, existing_attributes)
            .join(
                filter_not_null(updates, natural_key).select(
                    natural_key, attributes.alias("newest")
                ),
                natural_key,
                "full",
            )
            .join(
                filter_not_null(facts, natural_key).select(natural_key).distinct(),
                natural_key,
                "full",
            )
            .select(
                natural_key,
                surrogate_key,
                F.coalesce("newest", "known").alias("record"),
            )
        )
        members, max_key = materialize_with_metric(
            members, F.coalesce(F.max(surrogate_key), F.lit(NULL_ID_SURROGATE_KEY))
        )

        new_members = members.filter(surrogate_key.isNull())
        new_members = OrderedGroups(new_members, [], [natural_key]).total_before(
            new_members, F.lit(1), "place"
        )
        keyed_members = members.filter(surrogate_key.isNotNull()).union(
            new_members.select(natural_key, F.col("place") + max_key + 1, "record")
        )
        dim_df = keyed_members.select(
            surrogate_key,
            natural_key,
            "record.*",
            F.col("record").isNull().alias("is_inferred"),
        )
        null_id_member = dim_df.sparkSession.range(1).select(
            F.lit(NULL_ID_SURROGATE_KEY).alias(self.key),
            F.lit(False).alias("is_inferred"),
        )
        return self.table.overwrite(
            dim_df.unionByName(null_id_member, allowMissingColumns=True)
        )

    def with_keys(self, facts: DataFrame) -> DataFrame:
        """Look up and add this dimension's surrogate key for each fact row."""
        members = self.table.read().select(self.natural_id, self.key)
        return lookup_join(facts, members, self.natural_id).fillna(
            {self.key: NULL_ID_SURROGATE_KEY}
        )


class SurrogateKeyStar:
    """The user and product dimensions and the fact table that references their surrogate keys."""

    def __init__(self, lake: Lake):
        self.users = SurrogateKeyDimension(
            lake, "dim_users", schemas.DIM_USERS, "user_key"
        )
        self.products = SurrogateKeyDimension(
            lake, "dim_products", schemas.DIM_PRODUCTS, "product_key"
        )
        self.facts = lake.table("gold/keyed/fact_orders", KEYED_FACTS_SCHEMA)

    def load(
        self, dim_users: DataFrame, dim_products: DataFrame, fact_orders: DataFrame
    ) -> None:
        """Refresh the star schema from gold. ``fact_orders`` is read several times and should be materialized.

        Surrogate keys are written before any fact references them, so they stay stable across reruns and restarts.
        """
        sources = {self.users: dim_users, self.products: dim_products}
        steps = [
            Step(dimension.name, partial(dimension.load, df, fact_orders))
            for dimension, df in sources.items()
        ]
        run_steps(fact_orders.sparkSession, steps)
        self.facts.overwrite(self.products.with_keys(self.users.with_keys(fact_orders)))
