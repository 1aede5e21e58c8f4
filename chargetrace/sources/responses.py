"""Parse transactions from the ledger service's JSON responses using an explicit schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.json_text import extract_json_objects
from chargetrace.keys import OWNER_KEY, TRANSACTION_KEY
from chargetrace.operators.skew import latest_per_group
from chargetrace.sources.landing import HTTP_OK, read_response_files
from chargetrace.sources.schemas import SERVICE_FIELD_NAMES, TRANSACTION_FIELDS, to_ddl

GOOD_OUTCOME = "good"
# Sort key that orders responses from oldest to newest.
RESPONSE_RECENCY_COLUMNS = ("fetched_at", "response_id")

_TRANSACTION_SCHEMA = to_ddl(
    {
        SERVICE_FIELD_NAMES.get(name, name): data_type
        for name, data_type in TRANSACTION_FIELDS.items()
    }
)
_BODY_SCHEMA = f"struct<data struct<transactions array<struct<{_TRANSACTION_SCHEMA}>>>>"
_ENVELOPE_SCHEMA = f"bodies array<{_BODY_SCHEMA}>, closed boolean, malformed string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and parsed ``transactions``, which are null for failed responses."""
    # Spark stops parsing after the first JSON value, so wrap the body in an envelope to detect trailing content.
    wrapped_json = F.concat(
        F.lit('{"bodies":['), "json_text", F.lit('],"closed":true}')
    )
    parsed = F.from_json(
        F.when(F.col("http_status") == HTTP_OK, wrapped_json),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    outcome = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.col("transactions").isNotNull(), GOOD_OUTCOME)
        .otherwise("bad_body")
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-parse each body.
    transactions = F.explode(
        F.transform(F.array(parsed), _extract_transactions_if_complete)
    )
    return responses.withColumn("transactions", transactions).withColumn(
        "outcome", outcome
    )


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and keep the successful ones with a complete body."""
    successful = parse_responses(responses).where(F.col("outcome") == GOOD_OUTCOME)
    return successful.select("response_id", "owner_id", "fetched_at", "transactions")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated failed responses with their body and ``outcome``, for quarantine."""
    failed = parse_responses(responses).where(F.col("outcome") != GOOD_OUTCOME)
    return failed.drop("transactions").dropDuplicates(["response_id"])


def get_latest_successful_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and return the latest successful one for each owner."""
    return latest_per_group(
        get_successful_responses(responses), OWNER_KEY, *RESPONSE_RECENCY_COLUMNS
    )


def flatten_transactions(parsed_responses: DataFrame) -> DataFrame:
    """Flatten parsed responses to one row per transaction, using the ledger table's column names."""
    flattened = parsed_responses.select(
        "response_id", "owner_id", "fetched_at", F.inline("transactions")
    )
    return flattened.withColumnsRenamed(
        {service_field: column for column, service_field in SERVICE_FIELD_NAMES.items()}
    )


def get_fetched_transactions(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ID and return one row per successful response and transaction."""
    return flatten_transactions(
        get_successful_responses(responses.dropDuplicates(["response_id"]))
    )


def get_latest_transactions(responses: DataFrame) -> DataFrame:
    """Return each transaction from the latest successful response that contains it."""
    return latest_per_group(
        flatten_transactions(get_successful_responses(responses)),
        TRANSACTION_KEY,
        *RESPONSE_RECENCY_COLUMNS,
    )


def get_transactions_with_json(responses: DataFrame) -> DataFrame:
    """Return one row per successful response and transaction, with the full source JSON object in ``fetched_json``."""
    json_objects = extract_json_objects("json_text", "data", "transactions")
    with_json = F.zip_with(
        "transactions",
        json_objects,
        lambda txn, raw_json: txn.withField("fetched_json", raw_json),
    )
    successful = parse_responses(responses).where(F.col("outcome") == GOOD_OUTCOME)
    return flatten_transactions(
        successful.withColumn("transactions", evaluate_once(with_json))
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON response file, or a folder of them, into the ``ledger_txns`` schema."""
    latest_transactions = get_latest_transactions(read_response_files(spark, path))
    return latest_transactions.select(
        "owner_id", *TRANSACTION_FIELDS, F.col("fetched_at").alias("loaded_at")
    )


def _extract_transactions_if_complete(envelope: Column) -> Column:
    is_complete = (
        envelope["malformed"].isNull()
        & envelope["closed"]
        & (F.size(envelope["bodies"]) == 1)
    )
    return F.when(is_complete, F.get(envelope["bodies"], 0)["data"]["transactions"])
