"""HTTP poll results: publishing, landing, failures and polling health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import is_json_object, top_level_text

_SPACE = r"^\s+|\s+$"


def successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("status") == 200)


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful responses (status 200) and the failure report of the rest.

    The two filters are complementary and null-safe: a timeout (null
    status) is a failure.
    """
    return successful_responses(responses), failed_responses(responses)


def publish_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses as unkeyed topic messages; a header names the request."""
    header = F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value"))
    return successful_responses(responses).select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("body"), "UTF-8").alias("value"), F.array(header).alias("headers"))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Every response whose status is not 200 (timeouts included)."""
    return responses.filter(~F.col("status").eqNullSafe(200)).select(
        "request_id", "city_query", "status",
        top_level_text(F.col("body"), "message").alias("message"))


def raw_document_key(city: str = "city_query", ts: str = "requested_at"):
    return F.concat(F.lit("raw/weather_"), F.col(city), F.lit("_"),
                    F.date_format(F.col(ts), "yyyyMMdd_HHmmss"), F.lit(".json"))


def _latest_accepted(responses: DataFrame) -> DataFrame:
    accepted = responses.filter(F.col("status").between(200, 399) & is_json_object(F.col("body")))
    latest = accepted.groupBy(raw_document_key().alias("object_key")).agg(
        F.max(F.struct("requested_at", "request_id", "body")).alias("w"))
    return latest.select("object_key", "w.request_id", "w.requested_at", "w.body")


def land_raw_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses (2xx/3xx with a JSON object body) keyed for landing.

    When several responses map to one key the latest request wins, ties to
    the larger request id; the choice is one aggregation keyed on the object
    key.
    """
    return _latest_accepted(responses).select(
        "object_key", "request_id", F.col("body").alias("document"))


def landed_documents(responses: DataFrame) -> DataFrame:
    """``land_raw_responses`` in the landing area's row layout."""
    return _latest_accepted(responses).select(
        "object_key", F.col("requested_at").alias("last_modified"),
        F.octet_length("body").cast("bigint").alias("size_bytes"), "body")


def _normalised(column: str):
    """Trimmed of surrounding white space (tabs and line breaks too), lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), _SPACE, ""))


def returned_names(responses: DataFrame) -> DataFrame:
    """``city_query, name`` of successful responses whose body has a string name."""
    v = F.try_parse_json(F.col("body"))
    name_v = F.try_variant_get(v, "$.name", "variant")
    return successful_responses(responses).select(
        "city_query",
        F.when(F.schema_of_variant(name_v) == "STRING",
               F.try_variant_get(v, "$.name", "string")).alias("name"),
        F.schema_of_variant(v).startswith("OBJECT").alias("is_obj"),
    ).filter(F.col("is_obj") & F.col("name").isNotNull()).drop("is_obj")


def city_alias_map(responses: DataFrame) -> DataFrame:
    """The canonical city name behind each poll-list spelling.

    For every ``city_query`` the name the API returned most often (ties to
    the smaller name in code-point order), how many successful responses
    named a city, how many different names came back and the canonical
    name's share.  Lets the poll list be cleaned and joins by city name be
    made through the canonical spelling.
    """
    counts = returned_names(responses).groupBy("city_query", "name").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("city_query").orderBy(F.col("n").desc(), F.col("name").asc())
    top = counts.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1)
    totals = counts.groupBy("city_query").agg(
        F.sum("n").alias("responses"), F.count(F.lit(1)).alias("name_variants"))
    return top.join(totals, "city_query").select(
        "city_query", F.col("name").alias("canonical_name"), "responses", "name_variants",
        (F.col("n") / F.col("responses")).alias("canonical_share"))


def query_name_mismatches(responses: DataFrame) -> DataFrame:
    """Poll-list names that differ from the name the API returned."""
    ok = returned_names(responses).filter(F.col("city_query") != F.col("name"))
    return ok.groupBy("city_query", "name").agg(F.count(F.lit(1)).alias("responses")).select(
        "city_query", "name",
        F.when(_normalised("city_query") == _normalised("name"), F.lit("case_or_space"))
        .otherwise(F.lit("different")).alias("kind"),
        "responses")


def response_error_rates(responses: DataFrame) -> DataFrame:
    s = F.col("status")
    return responses.groupBy(F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s.between(400, 499)).alias("client_errors"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(s.isNull()).alias("timeouts"),
    ).withColumn("error_share", (F.col("requests") - F.col("ok")) / F.col("requests"))


def api_latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return responses.filter(F.col("status").isNotNull()).groupBy(
        F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("q")
    ).select("request_date", "requests", F.col("q")[0].cast("int").alias("p50"),
             F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"))
