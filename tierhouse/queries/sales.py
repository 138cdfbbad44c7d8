"""Jobs for point-of-sale receipts, which have nested, decimal and binary columns."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import ingest, receipts
from tierhouse.plans.adhoc import run_sql
from tierhouse.plans.job import Job, Run
from tierhouse.queries.inputs import (
    SALES_CONFIG,
    begin_run,
    make_config_paths,
    create_scratch_table,
    read_input,
)
from tierhouse.tables import merge

# Pre-aggregate receipts by buyer and month so that frequent buyers do not skew the join.
REVENUE_BY_TIER_AND_MONTH = """
    WITH current_receipts AS (
        SELECT max_by(user_id, revision) AS user_id, max_by(sold_at, revision) AS sold_at,
               max_by(total, revision) AS total
        FROM receipts
        GROUP BY receipt_id
    ),
    buyer_months AS (
        SELECT user_id, trunc(date(sold_at), 'month') AS sale_month, count(*) AS receipt_count, sum(total) AS revenue
        FROM current_receipts
        GROUP BY ALL
    )
    SELECT users.user_id IS NOT NULL AS known_user, tier, sale_month, sum(receipt_count) AS receipt_count,
           count(buyer_months.user_id) AS buyer_count, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
    FROM buyer_months LEFT JOIN users ON buyer_months.user_id = users.user_id
    GROUP BY ALL
"""

CURRENT_RECEIPTS_SQL = """
    SELECT * FROM sale_receipts QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY revision DESC) = 1
"""


def configured_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the receipt job with its source and three targets configured in YAML; return daily store revenue."""
    run = receipts.RECEIPT_REFRESH.run(
        spark, SALES_CONFIG, **make_config_paths(spark, data_dir)
    )
    return run.table("gold", receipts.DAILY_REVENUE).read()


DAILY_STORE_REVENUE_SQL = f"""
    SELECT store_code, sold_at::DATE AS sale_date, count(*) AS receipt_count, sum(total)::DECIMAL(38, 2) AS revenue
    FROM ({CURRENT_RECEIPTS_SQL}) GROUP BY ALL
"""


def custom_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per product using custom ETL stages and no configuration file."""
    totals_table = create_scratch_table(spark)

    def extract(run: Run) -> DataFrame:
        revisions_df = read_input(run.spark, data_dir, "sale_receipts")
        run.check_not_empty(revisions_df, "extract")
        return revisions_df

    def transform(run: Run, revisions_df: DataFrame) -> DataFrame:
        return receipts.explode_basket_entries(
            receipts.get_latest_receipts(
                revisions_df.select("receipt_id", "revision", "basket")
            )
        )

    def load(run: Run, entries_df: DataFrame) -> None:
        totals_table.write(receipts.aggregate_product_sales(entries_df), "overwrite")

    Job("product totals", extract, transform, load).run(spark)
    return totals_table.read()


PRODUCT_TOTALS_SQL = f"""
    SELECT entry.sku AS sku, count(*) AS entry_count, count(DISTINCT receipt_id) AS receipt_count,
           sum(entry.quantity)::BIGINT AS units,
           sum(entry.quantity * entry.unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
    FROM (SELECT receipt_id, unnest(basket) AS entry FROM ({CURRENT_RECEIPTS_SQL}))
    WHERE entry IS NOT NULL GROUP BY ALL
"""


def _flatten_receipts_sql(source: str) -> str:
    return f"""
        SELECT receipt_id, revision, user_id, store_code, sold_at, total, payment.method AS pay_method,
               payment.approved AS pay_approved, hex(seal) AS seal_hex, len(basket)::INT AS basket_size,
               entry_no::INT AS entry_no, basket[entry_no + 1].sku AS sku, basket[entry_no + 1].quantity AS quantity,
               basket[entry_no + 1].unit_price AS unit_price
        FROM (
            SELECT *, unnest(CASE WHEN len(basket) > 0 THEN range(len(basket)) ELSE [NULL] END) AS entry_no
            FROM {source}
        )
    """


def parquet_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the receipts into bronze using the Parquet files' schema, and return the flattened table."""
    return receipts.flatten(
        ingest.ingest(begin_run(spark, data_dir, SALES_CONFIG), "receipts").read()
    )


FLAT_RECEIPTS_SQL = _flatten_receipts_sql("sale_receipts")


def merge_nested_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each receipt's first revision, upsert its latest correction and return the flattened table."""
    revisions_df = read_input(spark, data_dir, "sale_receipts")
    table = create_scratch_table(spark, revisions_df.filter("revision = 1"))
    merge(
        table,
        receipts.get_latest_receipts(revisions_df.filter("revision > 1")),
        "target.receipt_id = source.receipt_id",
    )
    return receipts.flatten(table.read())


FLAT_CORRECTED_RECEIPTS_SQL = f"""
    WITH target AS (SELECT * FROM sale_receipts WHERE revision = 1),
    source AS (SELECT * FROM ({CURRENT_RECEIPTS_SQL}) WHERE revision > 1),
    merged AS (
        SELECT * FROM target ANTI JOIN source USING (receipt_id)
        UNION ALL SELECT source.* FROM source LEFT JOIN target ON source.receipt_id = target.receipt_id
    )
    {_flatten_receipts_sql("merged")}
"""


def sql_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per user tier and month with SQL over the bronze receipts and users tables."""
    return run_sql(
        spark,
        REVENUE_BY_TIER_AND_MONTH,
        ingest.ingest_all(begin_run(spark, data_dir, SALES_CONFIG)),
    )


TIER_REVENUE_SQL = f"""
    SELECT users.user_id IS NOT NULL AS known_user, tier, date_trunc('month', sold_at)::DATE AS sale_month,
           count(*) AS receipt_count, count(DISTINCT receipts.user_id) AS buyer_count,
           sum(total)::DECIMAL(38, 2) AS revenue
    FROM ({CURRENT_RECEIPTS_SQL}) receipts LEFT JOIN app_users users ON receipts.user_id = users.user_id
    GROUP BY ALL
"""
