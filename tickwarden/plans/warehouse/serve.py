"""End-to-end job that builds the warehouse and then serves pending requests from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickwarden.api import MarketData
from tickwarden.concurrency import run_concurrently
from tickwarden.operators.frames import union_all
from tickwarden.plans.access.lookups import read_requests
from tickwarden.plans.warehouse.build import rebuild
from tickwarden.storage.formats import create_parquet_writer
from tickwarden.storage.scratch import new_scratch_path, temporary_stages
from tickwarden.storage.warehouse import Warehouse

# API name -> response column that holds the close price of the requested row.
CLOSE_COLUMN_BY_API = {
    "get_price": "spot_close",
    "get_signals": "close_px",
    "get_features": "close_px",
    "get_features_batch": "spot_close",
}


def build_and_serve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``<out_dir>/warehouse``, serve all requests, and return a summary.

    Responses are written to ``<out_dir>/answers``.
    """
    out_dir = out_dir or new_scratch_path(spark, "service")
    rebuild(Warehouse(spark, f"{out_dir}/warehouse"), data_dir)
    requests = read_requests(spark, data_dir, *CLOSE_COLUMN_BY_API)
    return serve_requests(requests, f"{out_dir}/warehouse", f"{out_dir}/answers")


def serve_requests(
    requests: DataFrame, warehouse_dir: str, responses_dir: str
) -> DataFrame:
    """Write one response table per API and return one summary row per request.

    The summary holds the response's row count, sum of close prices and flagged row count.
    """
    spark = requests.sparkSession
    market_data = MarketData(spark, warehouse_dir)

    def write_responses(api_name: str) -> DataFrame:
        responses = market_data.answer(
            api_name, requests.filter(col("api_name") == api_name)
        )
        path = f"{responses_dir}/{api_name}"
        create_parquet_writer(responses).save(path, mode="overwrite")
        stored_df = spark.read.schema(responses.schema).parquet(path)
        return stored_df.selectExpr(
            "request_id", f"{CLOSE_COLUMN_BY_API[api_name]} AS close", "anomaly_code"
        )

    with temporary_stages(spark):
        response_dfs = run_concurrently(
            spark,
            *[partial(write_responses, api_name) for api_name in CLOSE_COLUMN_BY_API],
        )
    response_stats = (
        union_all(response_dfs)
        .groupBy("request_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("close").alias("close_sum"),
            count_if(col("anomaly_code") > 0).alias("n_flagged"),
        )
    )
    summary_df = requests.select("request_id", "api_name").join(
        response_stats, "request_id", "left"
    )
    return summary_df.fillna(0, ["n_rows", "n_flagged"])
