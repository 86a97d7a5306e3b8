"""Column roles and declared schemas of the churn tables.

The feature contract is positional: scoring requests, uploads and logged rows carry the 19
features in exactly this order, and every model is fitted on them in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID_COLUMN = "customerID"
LABEL_COLUMN = "Churn"

# The 19 model features in contract order.
FEATURES = [
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
]

# Raw string features that are label-encoded (every string feature except TotalCharges).
CATEGORY_COLUMNS = [
    "gender",
    "Partner",
    "Dependents",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
]

# Raw numeric features that pass through preparation unchanged.
PASSTHROUGH_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges"]

# The text column holding a number with blanks, and its stand-in for missing categories.
DIRTY_NUMBER_COLUMN = "TotalCharges"
MISSING_CATEGORY = "nan"


def _raw_type(name: str) -> T.DataType:
    if name in ("SeniorCitizen", "tenure"):
        return T.LongType()
    if name == "MonthlyCharges":
        return T.DoubleType()
    return T.StringType()


RAW_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(ID_COLUMN, T.StringType())]
    + [T.StructField(c, _raw_type(c)) for c in FEATURES]
    + [T.StructField(LABEL_COLUMN, T.StringType())]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [
        T.StructField("predicted_churn", T.IntegerType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ]
)

REQUEST_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("event", T.StringType()),
    ]
)

VECTOR_UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line_text", T.StringType()),
    ]
)

METRIC_POINT_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("metric_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("dimension_name", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

_KV_STRING = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_KV_DOUBLE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())])

TRAINING_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("backend", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("params", T.ArrayType(_KV_STRING)),
        T.StructField("metrics", T.ArrayType(_KV_DOUBLE)),
    ]
)

RETENTION_PLAYBOOK_SCHEMA = T.StructType(
    [
        T.StructField("risk_tier", T.StringType()),
        T.StructField("action_rank", T.IntegerType()),
        T.StructField("action_code", T.StringType()),
        T.StructField("action_text", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "subscribers": RAW_CUSTOMER_SCHEMA,
    "prediction_logs": PREDICTION_LOG_SCHEMA,
    "request_payloads": REQUEST_PAYLOAD_SCHEMA,
    "vector_uploads": VECTOR_UPLOAD_SCHEMA,
    "metric_points": METRIC_POINT_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "retention_playbook": RETENTION_PLAYBOOK_SCHEMA,
}
