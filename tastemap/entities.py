"""Topics and fixed schemas for the three source entities: users, products and transactions."""

from dataclasses import dataclass

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Entity:
    """A record type. Its first field is an id but not a unique key: different records can share an id."""

    name: str
    topic: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    @property
    def required_schema(self) -> StructType:
        """The fields required for a valid record, which also form the deduplication key."""
        return StructType(
            [field for field in self.schema if field.name not in self.optional]
        )

    @property
    def required(self) -> list[str]:
        return self.required_schema.names


USERS = Entity(
    name="users",
    topic="usuarios",
    schema=StructType(
        [
            StructField("user_id", LongType()),
            StructField("name", StringType()),
            StructField("age", IntegerType()),
            StructField("gender", StringType()),
        ]
    ),
)

PRODUCTS = Entity(
    name="products",
    topic="productos",
    schema=StructType(
        [
            StructField("product_id", LongType()),
            StructField("name", StringType()),
            StructField("category", StringType()),
            StructField("price", FloatType()),
        ]
    ),
)

TRANSACTIONS = Entity(
    name="transactions",
    topic="transacciones",
    schema=StructType(
        [
            StructField("transaction_id", LongType()),
            StructField("product_id", LongType()),
            StructField("user_id", LongType()),
            StructField("quantity", IntegerType()),
            StructField("timestamp", StringType()),
        ]
    ),
    optional=("quantity",),
)

ENTITIES = (USERS, PRODUCTS, TRANSACTIONS)

# The deduplication key for purchases, and the sort keys for a user's purchase history and a topic's messages.
PURCHASE_COLUMNS = TRANSACTIONS.required
HISTORY_ORDER = ["timestamp", "transaction_id", "product_id"]
ARRIVAL_ORDER = ["arrived_at", "msg_shard", "msg_offset"]
