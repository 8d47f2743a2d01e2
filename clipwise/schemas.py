"""Table schemas. Field order defines the column order of headerless files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


USER_KEYS = ("user_id",)
MERCHANT_KEYS = ("merchant_id",)
PAIR_KEYS = USER_KEYS + MERCHANT_KEYS

CANDIDATES = layout(
    user_id=LONG,
    merchant_id=LONG,
    coupon_id=LONG,
    discount_rate=TEXT,
    distance=INT,
    date_received=DATE,
)
LOG = layout(CANDIDATES, date_used=DATE)

_PAIR_FEATURE_SCHEMA = layout(
    f1=LONG, f2=LONG, f3=DOUBLE, f4=LONG, f5=DOUBLE, f6=LONG, f7=INT, f8=INT
)
_OFFER_FEATURE_SCHEMA = layout(f9=INT, f10=DOUBLE)
_USER_FEATURE_SCHEMA = layout(
    u1=LONG, u2=LONG, u3=DOUBLE, u4=LONG, u5=DOUBLE, u6=LONG, u7=DOUBLE
)
_MERCHANT_FEATURE_SCHEMA = layout(m1=LONG, m2=LONG, m3=LONG, m4=DOUBLE, m5=DOUBLE)
_FEATURE_SCHEMA = layout(
    _PAIR_FEATURE_SCHEMA,
    _OFFER_FEATURE_SCHEMA,
    _USER_FEATURE_SCHEMA,
    _MERCHANT_FEATURE_SCHEMA,
)

PAIR_FEATURES = tuple(_PAIR_FEATURE_SCHEMA.names)
USER_FEATURES = tuple(_USER_FEATURE_SCHEMA.names)
MERCHANT_FEATURES = tuple(_MERCHANT_FEATURE_SCHEMA.names)
FEATURES = tuple(_FEATURE_SCHEMA.names)

LABELLED = layout(LOG, _FEATURE_SCHEMA, label=INT)
SCORING = layout(CANDIDATES, _FEATURE_SCHEMA)
SUBMISSION = layout(user_id=LONG, coupon_id=LONG, date_received=DATE, score=DOUBLE)

LINE_POSITION = layout(file_id=LONG, line_no=INT)
DELIVERED_LINES = layout(LINE_POSITION, delivered_on=DATE, line_text=TEXT)
QUARANTINE = layout(LINE_POSITION, line_text=TEXT, reason=TEXT)

PAST_SCORES = layout(
    model_name=TEXT,
    user_id=LONG,
    merchant_id=LONG,
    coupon_id=LONG,
    scored_on=DATE,
    label=INT,
    score=DOUBLE,
)

# Columns of a named feature table excluded from model input: IDs, and two day gaps that overfit.
ID_COLUMNS = ("row_id", "user_id")
DAY_GAP_COLUMNS = ("day_gap_before", "day_gap_after")
