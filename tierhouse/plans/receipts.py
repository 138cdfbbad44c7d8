"""Point-of-sale pipeline that deduplicates receipt revisions and aggregates daily revenue per store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.latest import latest_per_key
from tierhouse.plans.ingest import ingest
from tierhouse.plans.job import Job, Run

RECEIPTS = "receipts"
DAILY_REVENUE = "daily_store_revenue"

MONEY_TYPE = "decimal(38, 2)"


def get_latest_receipts(revisions: DataFrame) -> DataFrame:
    """Deduplicate receipts, keeping the highest revision of each."""
    return latest_per_key(revisions, ["receipt_id"], ["revision"])


def aggregate_daily_store_revenue(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(
        "store_code", F.col("sold_at").cast("date").alias("sale_date")
    ).agg(
        F.count("*").alias("receipt_count"),
        F.sum("total").cast(MONEY_TYPE).alias("revenue"),
    )


def explode_basket_entries(receipts: DataFrame) -> DataFrame:
    """Return one row per non-null basket entry, with its ``receipt_id``."""
    entries = receipts.select("receipt_id", F.explode("basket").alias("entry"))
    return entries.filter("entry IS NOT NULL").select("receipt_id", "entry.*")


def aggregate_product_sales(entries: DataFrame) -> DataFrame:
    """Aggregate sales by SKU. Returned items have negative quantities and reduce units and revenue."""
    return entries.groupBy("sku").agg(
        F.count("*").alias("entry_count"),
        F.count_distinct("receipt_id").alias("receipt_count"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price"))
        .cast(MONEY_TYPE)
        .alias("revenue"),
    )


def flatten(receipts: DataFrame) -> DataFrame:
    """Flatten to one row per basket entry (at least one per receipt), for tools that cannot read nested types."""
    return receipts.selectExpr(
        "*", "posexplode_outer(basket) AS (entry_no, entry)"
    ).selectExpr(
        "receipt_id",
        "revision",
        "user_id",
        "store_code",
        "sold_at",
        "total",
        "payment.method AS pay_method",
        "payment.approved AS pay_approved",
        "hex(seal) AS seal_hex",
        "array_size(basket) AS basket_size",
        "entry_no",
        "entry.*",
    )


def _extract(run: Run) -> DataFrame:
    return ingest(run, RECEIPTS, source=run.config.batch_source()).read()


def _transform(run: Run, bronze: DataFrame) -> DataFrame:
    return run.publish(get_latest_receipts(bronze), "silver", RECEIPTS).read()


def _load(run: Run, silver: DataFrame) -> None:
    run.publish(aggregate_daily_store_revenue(silver), "gold", DAILY_REVENUE)


RECEIPT_REFRESH = Job("receipt refresh", _extract, _transform, _load)
