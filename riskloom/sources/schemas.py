"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TRANSACTION_TYPES = {
    "step": IntegerType(),
    "txn_type": StringType(),
    "amount": MONEY,
    "name_orig": StringType(),
    "old_balance_orig": MONEY,
    "new_balance_orig": MONEY,
    "name_dest": StringType(),
    "old_balance_dest": MONEY,
    "new_balance_dest": MONEY,
    "is_fraud": IntegerType(),
    "is_flagged_fraud": IntegerType(),
}

TRANSACTION = _schema(**_TRANSACTION_TYPES)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
BALANCE_COLUMNS = (
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS)

# Maps internal column names to those used in landed file headers and the published SQL tables.
SOURCE_COLUMN_NAMES = {
    "step": "step",
    "txn_type": "type",
    "amount": "amount",
    "name_orig": "nameOrig",
    "old_balance_orig": "oldbalanceOrg",
    "new_balance_orig": "newbalanceOrig",
    "name_dest": "nameDest",
    "old_balance_dest": "oldbalanceDest",
    "new_balance_dest": "newbalanceDest",
    "is_fraud": "isFraud",
    "is_flagged_fraud": "isFlaggedFraud",
}

# Maximum length, in characters, of each string column in a landed file.
MAX_TEXT_LENGTHS = {"txn_type": 20, "name_orig": 50, "name_dest": 50}

TXN_LOG = _schema(txn_id=LongType(), **_TRANSACTION_TYPES)
TXN_FEED = _schema(txn_id=LongType(), sent_at=TimestampType(), **_TRANSACTION_TYPES)
TXN_CSV = _schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
SCORE_LOG = _schema(
    txn_id=LongType(),
    scored_at=TimestampType(),
    **_TRANSACTION_TYPES,
    fraud_probability=DoubleType(),
    anomaly_score=DoubleType(),
)
CASE_EDITS = _schema(
    edit_id=LongType(),
    txn_id=LongType(),
    edited_at=TimestampType(),
    case_status=StringType(),
    assignee=StringType(),
    note=StringType(),
)
COST_SETTINGS = _schema(
    setting_id=LongType(),
    setting_name=StringType(),
    missed_fraud_usd=MONEY,
    false_alarm_usd=MONEY,
)

# Output schema of the training job: the score log plus the risk columns.
SCORED_TRANSACTIONS = _schema(
    **{field.name: field.dataType for field in SCORE_LOG},
    split=StringType(),
    anomaly_score_norm=DoubleType(),
    risk_score=DoubleType(),
    risk_level=StringType(),
    predicted_fraud=IntegerType(),
)

TABLES = {
    "txn_log": TXN_LOG,
    "txn_feed": TXN_FEED,
    "txn_csv": TXN_CSV,
    "score_log": SCORE_LOG,
    "case_edits": CASE_EDITS,
    "cost_settings": COST_SETTINGS,
}
